WITH cur AS (
  SELECT gene_id, paper_id, link_rank, fetched_at
  FROM (SELECT DISTINCT gene_id, paper_id, link_rank, fetched_at FROM gene_links
        WHERE link_name = 'gene_pubmed') p
  JOIN (SELECT gene_id, max(fetched_at) AS fetched_at FROM gene_links
        WHERE link_name = 'gene_pubmed' GROUP BY gene_id) l USING (gene_id, fetched_at)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY gene_id ORDER BY link_rank, paper_id) AS INTEGER) AS link_pos
  FROM cur
), papers AS (
  SELECT pmid AS paper_id, coalesce(x.t, '') AS title, coalesce(x.a[1].text, '') AS abstract,
         x.k AS keywords, x.y AS pub_year, x.r AS revised_at, x.b AS batch
  FROM (SELECT pmid, arg_max({'t': title, 'a': abstract, 'k': keywords, 'y': pub_year,
                              'r': revised_at, 'b': batch}, revised_at) AS x
        FROM articles GROUP BY pmid)
), sel AS (SELECT gene_id, paper_id, link_pos FROM ranked WHERE link_pos <= 200),
kw AS (
  SELECT paper_id, kpos, trim(lower(k)) AS mention
  FROM (SELECT paper_id, unnest(keywords) AS k, generate_subscripts(keywords, 1) AS kpos FROM papers)
  WHERE trim(lower(k)) <> ''
),
pool AS (
  SELECT s.gene_id, CAST(row_number() OVER (PARTITION BY s.gene_id ORDER BY s.link_pos, kw.kpos) AS INTEGER) AS mention_pos,
         kw.mention
  FROM sel s JOIN kw USING (paper_id)
), firsts AS (SELECT gene_id, mention, min(mention_pos) AS f FROM pool GROUP BY gene_id, mention),
dm AS (
  SELECT gene_id, CAST(row_number() OVER (PARTITION BY gene_id ORDER BY f) AS INTEGER) AS first_pos, mention
  FROM firsts
), stops AS (SELECT DISTINCT Name AS term FROM stop_terms WHERE Name IS NOT NULL),
dd AS (SELECT gene_id, first_pos, array_to_string(list_filter(list_filter(regexp_split_to_array(mention, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''),
                        lambda w, i: list_position(list_filter(regexp_split_to_array(mention, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''), w) = i), ' ') AS disease FROM dm),
cands AS (
  SELECT gene_id, CAST(row_number() OVER (PARTITION BY gene_id ORDER BY first_pos) AS INTEGER) AS cand_rank, disease
  FROM dd WHERE disease NOT IN (SELECT term FROM stops)
)
SELECT gene_id, cand_rank, disease FROM cands
