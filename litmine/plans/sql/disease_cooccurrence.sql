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
), papers AS (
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
), nouns AS (SELECT * FROM tagged WHERE tag IN ('NN', 'NNS', 'FW', 'SYM', 'CD')),
docs AS (
  SELECT p.paper_id,
         coalesce(string_agg(n.lemma, ' ' ORDER BY CASE WHEN n.field = 'title' THEN 0 ELSE 1 END, n.pos), '') AS doc
  FROM papers p LEFT JOIN nouns n USING (paper_id) GROUP BY p.paper_id
),
terms AS (
  SELECT term, CASE WHEN bool_or(label = 'DISEASE') THEN 'DISEASE' ELSE 'CHEMICAL' END AS label,
         len(string_split(term, ' ')) AS n
  FROM entity_lexicon WHERE term IS NOT NULL GROUP BY term
),
words AS (SELECT paper_id, string_split(doc, ' ') AS w FROM docs),
starts AS (SELECT paper_id, w, unnest(range(1, len(w) + 1)) AS s FROM words),
grams AS (
  SELECT paper_id, s, k.n, array_to_string(w[s:s + k.n - 1], ' ') AS g
  FROM starts, (SELECT DISTINCT n FROM terms) k WHERE s + k.n - 1 <= len(w)
),
hits AS (SELECT g.paper_id, g.s, g.n, t.term, t.label FROM grams g JOIN terms t ON t.term = g.g AND t.n = g.n),
per AS (
  SELECT paper_id, list({'s': s, 'neg': -n, 'm': term, 'l': label} ORDER BY s, -n) AS h FROM hits GROUP BY paper_id
),
picked AS (
  SELECT paper_id, list_reduce(h, lambda acc, x: CASE WHEN x.s >= acc.free
                                   THEN {'free': x.s - x.neg, 'out': list_append(acc.out, x)} ELSE acc END,
                               {'free': 1::BIGINT, 'out': []::STRUCT(s BIGINT, neg BIGINT, m VARCHAR, l VARCHAR)[]}) AS r
  FROM per
),
ents AS (
  SELECT paper_id, CAST(o.s AS INTEGER) AS start, o.m AS mention, o.l AS label
  FROM (SELECT paper_id, unnest(r.out) AS o FROM picked)
),
dis AS (SELECT * FROM ents WHERE label = 'DISEASE' AND length(mention) <= 30)
SELECT a.mention AS disease_a, b.mention AS disease_b, count(DISTINCT a.paper_id) AS n_papers
FROM dis a JOIN dis b ON a.paper_id = b.paper_id AND a.mention < b.mention
GROUP BY 1, 2
