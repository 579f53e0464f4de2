import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmetrics.llm import langid
from reelmetrics.llm.queries import held_out, read


def test_held_out_documents_get_their_language(spark, data_root):
    documents = read(spark, f"{data_root}/sf0.01", "documents")
    held = held_out(3, 1)
    model = langid.learn_languages(documents.where(~held))
    found = langid.identify_languages(documents, model).join(documents.where(held).select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_longest_matches_are_counted_like_a_plain_search(spark, documents):
    text, other = "the cat sat on the mat", "le chat est sur la table"
    model = langid.learn_languages(documents((1, text, "en"), (2, other, "fr")))
    sample = b"the mat sat on a chat"
    rate = model.phrases(np.frombuffer(sample, np.uint8), np.array([0, len(sample)]))[0] * len(sample)
    for known, phrases in zip((text, other), rate):
        count, rest = 0, sample.decode()
        while rest:
            size = max([n for n in range(len(rest) + 1) if rest[:n] in known] or [0])
            count, rest = count + 1, rest[max(size, 1):]
        assert phrases == count


def test_odd_texts(spark, documents):
    table = documents((1, "the cat sat on the mat " * 9, "en"), (2, "le chat est sur la table " * 9, "fr"), (3, None), (4, ""),
                      (5, "12 !?"), (6, "THE CAT SAT"), (6, "THE CAT SAT"), (7, "x", None), (8, "le chat " * 20000, None))
    found = langid.identify_languages(table, langid.learn_languages(table)).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found if r["doc_id"] != 7) == [
        (1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (8, "fr")]
    assert all(0 <= r["score"] <= 1 for r in found)
    unlabelled = langid.learn_languages(documents((1, "a", None)))
    assert {r["lang_pred"] for r in langid.identify_languages(table, unlabelled).collect()} == {"und"}
    assert langid.identify_languages(table.limit(0), unlabelled).count() == 0


@pytest.mark.parametrize("count", [F.approx_count_distinct, F.count])
def test_a_language_of_many_copies_is_learnt_from_all_its_texts(spark, monkeypatch, count):
    # With the count of rows for that of texts, the first draw finds too few.
    monkeypatch.setattr(langid.F, "approx_count_distinct", count)
    copies = spark.range(100_000).selectExpr("'fr' as lang", "concat('texte', char(97 + id % 20)) as text")
    model = langid.learn_languages(copies.union(spark.sql("select 'en', 'the cat'")))
    assert model.languages == ["en", "fr"]
    known = [f"texte{chr(97 + i)}".encode() for i in range(20)]
    rates = model.phrases(np.frombuffer(b"".join(known), np.uint8), np.arange(0, 121, 6))
    assert (rates[:, 1] * 6 == 1).all()


def test_phrases_go_on_from_piece_to_piece(monkeypatch):
    rng = np.random.default_rng(1)
    known = [b"a" * 90 + b" the cat sat on the mat", bytes(rng.choice(list(b"abc "), 300).tolist())]
    letters = langid.alphabet([np.frombuffer(k, np.uint8) for k in known])
    tables = [langid.automaton(langid.spell(np.frombuffer(k, np.uint8), np.array([0, len(k)]), letters)[0], int(letters.max()) + 2) for k in known]
    model = langid.LanguageModel(["x", "y"], letters, tables)
    # The first text repeats one letter, so its phrases never fall into step.
    texts = [b"a" * 1000, b"", b"the cat sat on a mat " * 40, bytes(rng.choice(list(b"abcd "), 900).tolist()), b"c"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found = []
    for size in (4096, 16, 7):
        monkeypatch.setattr(langid, "PIECE", size)
        found.append(model.phrases(data, offsets))
    assert (found[0] == found[1]).all() and (found[0] == found[2]).all()
    assert found[0][0, 0] * 1000 == 12
