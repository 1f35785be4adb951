"""Model hooks run a user's model per paper with the lexicon paths' columns."""

from litmine.operators import corpus, entities, models


def _suffix_tagger():
    # a made-up stand-in model: plural-looking words are NNS, 'of' is IN
    def tag(words):
        return ["IN" if w == "of" else ("NNS" if w.endswith("s") else "NN") for w in words]
    return tag


def _pair_finder():
    # a made-up stand-in model: any word followed by 'cancer' is a disease mention
    def find(words):
        return [(i + 1, 2, "DISEASE") for i in range(len(words) - 1) if words[i + 1] == "cancer"]
    return find


def test_tag_with_model(spark):
    rows = [(1, "title", 1, "cells"), (1, "title", 2, "of"), (1, "title", 3, "lung"),
            (2, "abstract", 4, "tumor")]
    lemmas = spark.createDataFrame(rows, "paper_id long, field string, pos int, lemma string")
    got = sorted(tuple(r) for r in models.tag_with_model(lemmas, _suffix_tagger).collect())
    assert got == [(1, "title", 1, "cells", "NNS"), (1, "title", 2, "of", "IN"),
                   (1, "title", 3, "lung", "NN"), (2, "abstract", 4, "tumor", "NN")]
    kept = corpus.filter_by_pos(models.tag_with_model(lemmas, _suffix_tagger))
    assert sorted(r.lemma for r in kept.collect()) == ["cells", "lung", "tumor"]


def test_extract_with_model(spark):
    docs = spark.createDataFrame([(1, "lung cancer cell"), (2, ""), (3, "breast cancer x lung cancer")],
                                 "paper_id long, doc string")
    got = sorted(tuple(r) for r in entities.filter_entities(
        models.extract_with_model(docs, _pair_finder)).collect())
    assert got == [(1, 1, "lung cancer", "DISEASE"), (3, 1, "breast cancer", "DISEASE"),
                   (3, 4, "lung cancer", "DISEASE")]


def test_linear_model_uses_words_around_and_labels_before(spark):
    rows = [("bias", "O", 5), ("word=lung", "B-DISEASE", 9), ("word=cancer", "B-DISEASE", 7),
            ("prev_label=B-DISEASE", "I-DISEASE", 3), ("word=cancer", "I-DISEASE", 6),
            ("next_word=-END-", "O", 1), ("digits", "O", 4), ("suffix=nib", "B-CHEMICAL", 8)]
    weights = models.read_weights(spark.createDataFrame(rows, "feature string, label string, weight int"))
    find = models.mentions_of(models.linear_labels(weights, "label"))
    assert find("lung cancer 12 imatinib cancer".split()) == [
        (1, 2, "DISEASE"), (4, 1, "CHEMICAL"), (5, 1, "DISEASE")]
    assert find([]) == []


def test_linear_model_labels_many_texts_at_once(spark):
    rows = [("bias", "O", 1), ("word=lung", "B", 3), ("prev_tag=B", "I", 2), ("prev_tags=B I", "I", 4),
            ("prev_tags=-START- -START-", "B", 1), ("next_word=-END-", "O", 3), ("prev_word=lung", "I", 1)]
    tagger = models.linear_labels(models.read_weights(spark.createDataFrame(rows, "f string, tag string, w int")), "tag")
    texts = [[], ["lung", "a", "b", "c"], ["a"], ["a", "lung"], []]
    want = [[], ["B", "I", "I", "O"], ["O"], ["B", "O"], []]
    assert tagger.many(texts) == want == [tagger(words) for words in texts]
    assert tagger.many([]) == []
