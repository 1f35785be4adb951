WITH counts AS (
  SELECT pmid, sum(c) AS n_rows, sum(c) - count(*) AS n_repeats
  FROM (SELECT pmid, revised_at, batch, title, abstract, keywords, journal, language, pub_year, count(*) AS c
        FROM articles GROUP BY ALL) GROUP BY pmid
),
v AS (SELECT pmid, arg_max({'r': revised_at, 'b': batch, 't': title, 'a': abstract}, revised_at) AS x
      FROM articles GROUP BY pmid)
SELECT a.pmid AS paper_id, any_value(counts.n_rows) AS n_rows, count(DISTINCT a.revised_at) AS n_versions,
       any_value(counts.n_repeats) AS n_repeats,
       count(CASE WHEN a.revised_at < v.x.r AND a.batch > v.x.b THEN 1 END) AS n_late,
       any_value(v.x.t IS NULL OR regexp_full_match(v.x.t, '[\s\p{Z}]*')) AS no_title,
       any_value(v.x.a IS NULL OR len(v.x.a) = 0 OR v.x.a[1].text IS NULL
                 OR regexp_full_match(v.x.a[1].text, '[\s\p{Z}]*')) AS no_abstract
FROM articles a JOIN counts USING (pmid) JOIN v USING (pmid) GROUP BY a.pmid
