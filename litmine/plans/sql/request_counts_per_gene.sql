WITH ids AS (SELECT DISTINCT gene_id FROM gene_records)
SELECT ids.gene_id, count(*) AS n_requests, min(r.requested_at) AS first_requested_at,
       max(r.requested_at) AS last_requested_at
FROM gene_requests r JOIN ids
  ON regexp_full_match(trim(r.gene_ref), '[0-9]+') AND trim(r.gene_ref) = CAST(ids.gene_id AS VARCHAR)
GROUP BY ids.gene_id
