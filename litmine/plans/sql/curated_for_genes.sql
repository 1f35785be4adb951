WITH known AS (
  SELECT DISTINCT g.gene_id
  FROM gene_requests r JOIN gene_records g
    ON regexp_full_match(trim(r.gene_ref), '[0-9]+') AND trim(r.gene_ref) = CAST(g.gene_id AS VARCHAR)
)
SELECT k.gene_id, c.diseaseName AS disease_name
FROM known k JOIN curated_associations c ON ltrim(c.geneId) = CAST(k.gene_id AS VARCHAR)
WHERE c.diseaseName IS NOT NULL
