WITH latest_rec AS (
  SELECT gene_id, x.p AS properties, x.t AS taxname, x.f AS fetched_at
  FROM (SELECT gene_id, arg_max({'p': properties, 't': taxname, 'f': fetched_at}, fetched_at) AS x
        FROM gene_records GROUP BY gene_id)
),
subs AS (
  SELECT gene_id, taxname, fetched_at,
         flatten(list_filter(list_transform(list_filter(properties, lambda e: e.label = 'Nomenclature'),
                                            lambda e: e.properties), lambda l: l IS NOT NULL)) AS s
  FROM latest_rec
),
profiles AS (
  SELECT gene_id,
         coalesce(list_filter(s, lambda e: e.label = 'Official Symbol')[-1].text, '') AS symbol,
         coalesce(list_filter(s, lambda e: e.label = 'Official Full Name')[-1].text, '') AS full_name,
         coalesce(taxname, ' ') AS taxonomy, fetched_at
  FROM subs
)
SELECT gene_id, symbol, full_name, taxonomy, fetched_at FROM profiles
