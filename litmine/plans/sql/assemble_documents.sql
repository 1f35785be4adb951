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
), kept AS (SELECT * FROM tokens WHERE lower(token) NOT IN ({ENGLISH_STOP_WORDS})),
lemmas AS (
  SELECT k.paper_id, k.field, k.pos, coalesce(w.lemma, lower(k.token)) AS lemma
  FROM kept k LEFT JOIN word_lexicon w ON w.form = lower(k.token)
), tagged AS (
  SELECT l.paper_id, l.field, l.pos, l.lemma,
         coalesce(w.tag, CASE WHEN regexp_full_match(l.lemma, '[0-9]+') THEN 'CD'
                              WHEN suffix(l.lemma, 'ly') THEN 'RB'
                              WHEN suffix(l.lemma, 'ing') THEN 'VBG'
                              WHEN suffix(l.lemma, 'ed') THEN 'VBN' ELSE 'NN' END) AS tag
  FROM lemmas l LEFT JOIN word_lexicon w ON w.form = l.lemma
),
nouns AS (SELECT * FROM tagged WHERE tag IN ('NN', 'NNS', 'FW', 'SYM', 'CD'))
SELECT p.paper_id,
       coalesce(string_agg(n.lemma, ' ' ORDER BY CASE WHEN n.field = 'title' THEN 0 ELSE 1 END, n.pos), '') AS doc
FROM papers p LEFT JOIN nouns n USING (paper_id) GROUP BY p.paper_id
