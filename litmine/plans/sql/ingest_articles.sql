WITH papers AS (
  SELECT pmid AS paper_id, coalesce(x.t, '') AS title, coalesce(x.a[1].text, '') AS abstract,
         x.k AS keywords, x.y AS pub_year, x.r AS revised_at, x.b AS batch
  FROM (SELECT pmid, arg_max({'t': title, 'a': abstract, 'k': keywords, 'y': pub_year,
                              'r': revised_at, 'b': batch}, revised_at) AS x
        FROM articles GROUP BY pmid)
)
SELECT paper_id, title, abstract, revised_at, batch FROM papers
