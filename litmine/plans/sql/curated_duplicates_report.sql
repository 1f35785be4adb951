WITH d AS (
  SELECT geneId, geneSymbol, diseaseId, diseaseName, diseaseType, score, NofPmids, source, YearInitial, YearFinal,
         count(*) AS c
  FROM curated_associations GROUP BY ALL
)
SELECT ltrim(geneId) AS gene_key, diseaseId AS disease_id, sum(c) AS n_rows, sum(c) - count(*) AS n_exact_repeats,
       count(DISTINCT source) AS n_sources, sum(CASE WHEN diseaseName IS NULL THEN c ELSE 0 END) AS n_null_names,
       max(score) AS max_score
FROM d GROUP BY ltrim(geneId), diseaseId HAVING sum(c) > 1
