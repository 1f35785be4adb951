WITH counts AS (
  SELECT gene_id, sum(c) AS n_rows, sum(c) - count(*) AS n_repeats
  FROM (SELECT gene_id, status, taxname, properties, fetched_at, count(*) AS c FROM gene_records GROUP BY ALL)
  GROUP BY gene_id
),
per_fetch AS (
  SELECT gene_id, fetched_at,
         coalesce(list_filter(flatten(list_filter(list_transform(list_filter(properties, lambda e: e.label = 'Nomenclature'),
                   lambda e: e.properties), lambda l: l IS NOT NULL)), lambda e: e.label = 'Official Symbol')[-1].text, '') AS symbol
  FROM gene_records
),
sym AS (SELECT gene_id, count(DISTINCT fetched_at) AS n_fetches, count(DISTINCT symbol) > 1 AS symbol_changed
        FROM per_fetch GROUP BY gene_id),
latest AS (SELECT gene_id, arg_max({'p': properties, 't': taxname}, fetched_at) AS x FROM gene_records GROUP BY gene_id)
SELECT gene_id, n_rows, n_repeats, n_fetches,
       coalesce(len(list_filter(flatten(list_filter(list_transform(list_filter(x.p, lambda e: e.label = 'Nomenclature'),
                lambda e: e.properties), lambda l: l IS NOT NULL)),
                lambda e: e.label = 'Official Symbol' AND e.text IS NOT NULL AND e.text <> '')) > 0, false) AS has_symbol,
       x.t IS NOT NULL AS has_taxname, symbol_changed
FROM counts JOIN sym USING (gene_id) JOIN latest USING (gene_id)
