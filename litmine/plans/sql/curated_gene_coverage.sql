SELECT ltrim(geneId) AS gene_key, count(*) AS n_rows, count(DISTINCT diseaseName) AS n_names,
       ltrim(geneId) IN (SELECT CAST(gene_id AS VARCHAR) FROM gene_records) AS in_records,
       ltrim(geneId) IN (SELECT CAST(gene_id AS VARCHAR) FROM gene_links WHERE link_name = 'gene_pubmed') AS has_links
FROM curated_associations GROUP BY ltrim(geneId)
