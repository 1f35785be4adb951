SELECT DISTINCT gene_id FROM gene_records
WHERE gene_id NOT IN (SELECT gene_id FROM gene_links WHERE link_name = 'gene_pubmed')
