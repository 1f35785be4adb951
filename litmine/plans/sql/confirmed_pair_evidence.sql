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
dis AS (SELECT * FROM ents WHERE label = 'DISEASE' AND length(mention) <= 30), sel AS (SELECT gene_id, paper_id, link_pos FROM ranked WHERE link_pos <= 200),
pool AS (
  SELECT s.gene_id, CAST(row_number() OVER (PARTITION BY s.gene_id ORDER BY s.link_pos, d.start) AS INTEGER) AS mention_pos,
         d.paper_id, d.start, d.mention, s.link_pos
  FROM sel s JOIN dis d USING (paper_id)
), firsts AS (SELECT gene_id, mention, min(mention_pos) AS f FROM pool GROUP BY gene_id, mention),
dm AS (
  SELECT gene_id, CAST(row_number() OVER (PARTITION BY gene_id ORDER BY f) AS INTEGER) AS first_pos, mention
  FROM firsts
), stops AS (SELECT DISTINCT Name AS term FROM stop_terms WHERE Name IS NOT NULL),
dd AS (SELECT gene_id, first_pos, array_to_string(list_filter(list_filter(regexp_split_to_array(mention, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''),
                        lambda w, i: list_position(list_filter(regexp_split_to_array(mention, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''), w) = i), ' ') AS disease FROM dm),
cands AS (
  SELECT gene_id, CAST(row_number() OVER (PARTITION BY gene_id ORDER BY first_pos) AS INTEGER) AS cand_rank, disease
  FROM dd WHERE disease NOT IN (SELECT term FROM stops)
), names AS (SELECT DISTINCT ltrim(geneId) AS gene_key, diseaseName AS disease_name FROM curated_associations WHERE diseaseName IS NOT NULL),
cset AS (SELECT gene_id, disease, min(cand_rank) AS first_rank, list_sort(list_distinct(list_filter(string_split(lower(regexp_replace(regexp_replace(disease, '[\x{80}-\x{FF}]', '', 'g'), '[^\p{L}\p{N}_]', ' ', 'g')), ' '), lambda w: w <> ''))) AS a FROM cands GROUP BY gene_id, disease),
nset AS (SELECT gene_key, disease_name, list_sort(list_distinct(list_filter(string_split(lower(regexp_replace(regexp_replace(disease_name, '[\x{80}-\x{FF}]', '', 'g'), '[^\p{L}\p{N}_]', ' ', 'g')), ' '), lambda w: w <> ''))) AS b FROM names),
pairs AS (
  SELECT c.gene_id, c.disease, c.first_rank, n.gene_key, n.disease_name, c.a, n.b
  FROM cset c JOIN nset n ON n.gene_key = CAST(c.gene_id AS VARCHAR)
),
parts AS (
  SELECT *, len(array_to_string(list_filter(a, lambda w: list_contains(b, w)), ' ')) AS t0,
         array_to_string(list_filter(a, lambda w: NOT list_contains(b, w)), ' ') AS ta,
         array_to_string(list_filter(b, lambda w: NOT list_contains(a, w)), ' ') AS tb,
         len(a) = 0 OR len(b) = 0 AS empty
  FROM pairs
),
parts2 AS (
  SELECT *, len(ta) AS la, len(tb) AS lb,
         CASE WHEN len(ta) <= len(tb) THEN ta ELSE tb END AS p,
         CASE WHEN len(ta) <= len(tb) THEN tb ELSE ta END AS q
  FROM parts
),
parts3 AS (
  -- bit-parallel LCS of the two tails; the shorter tail must be at most 125 characters
  SELECT *, t0 + la + CASE WHEN t0 > 0 AND la > 0 THEN 1 ELSE 0 END AS l1,
         t0 + lb + CASE WHEN t0 > 0 AND lb > 0 THEN 1 ELSE 0 END AS l2,
         t0 + CASE WHEN t0 > 0 AND la > 0 AND lb > 0 THEN 1 ELSE 0 END AS prefix,
         CASE WHEN len(p) = 0 THEN 0 ELSE (len(p) - bit_count(list_reduce(
         list_transform(string_split(q, ''), lambda ch: list_reduce(list_transform(range(len(p)),
             lambda i: CASE WHEN p[i + 1] = ch THEN (1::HUGEINT << i::HUGEINT) ELSE 0::HUGEINT END),
             lambda x, y: x | y, 0::HUGEINT)),
         lambda v, m: ((v + (v & m)) | (v & ~m)) & ((1::HUGEINT << len(p)::HUGEINT) - 1::HUGEINT),
         (1::HUGEINT << len(p)::HUGEINT) - 1::HUGEINT))) END AS tail_lcs
  FROM parts2
),
scored AS (
  SELECT *, CASE WHEN empty THEN 0 ELSE CAST(greatest(CASE WHEN (t0 + l1) = 0 THEN 0 ELSE round_even(200.0 * (t0) / (t0 + l1), 0) END, CASE WHEN (t0 + l2) = 0 THEN 0 ELSE round_even(200.0 * (t0) / (t0 + l2), 0) END,
                                              CASE WHEN (l1 + l2) = 0 THEN 0 ELSE round_even(200.0 * (prefix + tail_lcs) / (l1 + l2), 0) END) AS INTEGER) END AS score
  FROM parts3
), conf AS (
  SELECT gene_id, CAST(row_number() OVER (PARTITION BY gene_id ORDER BY r) AS INTEGER) AS confirm_rank, disease
  FROM (SELECT gene_id, disease, min(first_rank) AS r FROM scored WHERE score >= 80 GROUP BY gene_id, disease)
),
support AS (SELECT gene_id, array_to_string(list_filter(list_filter(regexp_split_to_array(mention, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''),
                        lambda w, i: list_position(list_filter(regexp_split_to_array(mention, '[\s\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> ''), w) = i), ' ') AS disease, paper_id, link_pos FROM pool)
SELECT c.gene_id, c.disease, count(DISTINCT s.paper_id) AS n_papers, CAST(min(s.link_pos) AS INTEGER) AS first_link_pos
FROM conf c LEFT JOIN support s USING (gene_id, disease) GROUP BY c.gene_id, c.disease
