WITH ids AS (SELECT DISTINCT gene_id FROM gene_records),
r AS (SELECT request_id, trim(gene_ref) AS ref FROM gene_requests)
SELECT r.request_id, r.ref, ids.gene_id IS NOT NULL AS known, ids.gene_id
FROM r LEFT JOIN ids ON regexp_full_match(r.ref, '[0-9]+') AND r.ref = CAST(ids.gene_id AS VARCHAR)
