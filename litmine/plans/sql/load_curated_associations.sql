SELECT ltrim(geneId) AS gene_id, diseaseId AS disease_id, diseaseName AS disease_name
FROM curated_associations WHERE diseaseName IS NOT NULL
