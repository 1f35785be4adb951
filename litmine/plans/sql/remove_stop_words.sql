WITH papers AS (
  SELECT pmid AS paper_id, coalesce(x.t, '') AS title, coalesce(x.a[1].text, '') AS abstract,
         x.k AS keywords, x.y AS pub_year, x.r AS revised_at, x.b AS batch
  FROM (SELECT pmid, arg_max({'t': title, 'a': abstract, 'k': keywords, 'y': pub_year,
                              'r': revised_at, 'b': batch}, revised_at) AS x
        FROM articles GROUP BY pmid)
), fields AS (
  SELECT paper_id, 'title' AS field, regexp_extract_all(title, '[\p{L}\p{N}_]+') AS toks FROM papers
  UNION ALL
  SELECT paper_id, 'abstract' AS field, regexp_extract_all(abstract, '[\p{L}\p{N}_]+') AS toks FROM papers
),
tokens AS (
  SELECT paper_id, field, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM fields
)
SELECT paper_id, field, pos, token FROM tokens WHERE lower(token) NOT IN ({ENGLISH_STOP_WORDS})
