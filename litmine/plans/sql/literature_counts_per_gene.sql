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
),
have AS (SELECT DISTINCT pmid FROM articles),
lc AS (SELECT gene_id, count(*) AS n_links, count(h.pmid) AS n_resolved,
              count(CASE WHEN link_pos <= 200 THEN h.pmid END) AS n_selected
       FROM ranked LEFT JOIN have h ON h.pmid = ranked.paper_id GROUP BY gene_id),
fc AS (SELECT gene_id, count(DISTINCT fetched_at) AS n_fetches FROM gene_links
       WHERE link_name = 'gene_pubmed' GROUP BY gene_id)
SELECT g.gene_id, coalesce(n_links, 0) AS n_links, coalesce(n_resolved, 0) AS n_resolved,
       coalesce(n_selected, 0) AS n_selected, coalesce(n_fetches, 0) AS n_fetches
FROM (SELECT DISTINCT gene_id FROM gene_records) g
LEFT JOIN lc USING (gene_id) LEFT JOIN fc USING (gene_id)
