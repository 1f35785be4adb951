"""Candidate lists equal the plain statement for random mention pools."""

from hypothesis import given, settings
from hypothesis import strategies as st

from litmine.operators import candidates
from tests.oracles import dedupe_words

WORDS = ["tumor", "lung", "cancer", "lesion", "Lesion", "pain", "cell"]
phrase = st.lists(st.sampled_from(WORDS), min_size=1, max_size=3).map(" ".join)


def _expected(pool, stops):
    out, seen = {}, {}
    for g, pos, m in sorted(pool, key=lambda r: (r[0], r[1])):
        seen.setdefault(g, [])
        if m not in seen[g]:
            seen[g].append(m)
    for g, ms in seen.items():
        kept = [d for d in (dedupe_words(m) for m in ms) if d not in stops]
        out.update({(g, i + 1): d for i, d in enumerate(kept)})
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), phrase), min_size=1, max_size=25),
       st.lists(st.sampled_from(WORDS + ["lung cancer", " pain"]), max_size=3))
def test_clean_candidates_property(spark, mentions, stops):
    pool = [(g, i + 1, m) for i, (g, m) in enumerate(mentions)]
    df = spark.createDataFrame(pool, "gene_id long, mention_pos int, mention string")
    st_df = spark.createDataFrame([(s,) for s in stops] + [(None,)], "Name string")
    got = {(r.gene_id, r.cand_rank): r.disease
           for r in candidates.clean_candidates(df, st_df).collect()}
    assert got == _expected(pool, set(stops))
