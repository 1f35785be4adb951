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
), known AS (
  SELECT DISTINCT g.gene_id
  FROM gene_requests r JOIN gene_records g
    ON regexp_full_match(trim(r.gene_ref), '[0-9]+') AND trim(r.gene_ref) = CAST(g.gene_id AS VARCHAR)
)
SELECT r.gene_id, r.link_pos, r.paper_id, coalesce(p.title, '') AS title, coalesce(p.abstract, '') AS abstract
FROM ranked r JOIN known USING (gene_id) LEFT JOIN papers p USING (paper_id)
WHERE r.link_pos <= 200
