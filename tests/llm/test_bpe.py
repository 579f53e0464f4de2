import hashlib
import os
import random

import numpy as np
import pytest
import tokenizers

from reelmetrics.llm import bpe
from reelmetrics.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def pair():
    return bpe.Tokenizer(tokenizer_file()), tokenizers.Tokenizer.from_file(tokenizer_file())


def test_ids_equal_the_library_on_random_texts(pair):
    own, library = pair
    pick = random.Random(1)
    texts = ["", " ", "Σας ΣΑΣ İ", "a\x1cb", "it's WE'LL 'd", "<|endoftext|>a<|startoftext|>", "é", "日本語 ½ 12", "a" * 3000]
    for _ in range(3000):
        letters = pick.choice(["ab", "aeinrst", "the ing'sd", "aA'!? .1é", "abcdefghijklmnopqrstuvwxyz"])
        texts.append("".join(pick.choice(letters) for _ in range(pick.randrange(1, 40))))
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<u4")
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_round_trip_digests(spark, documents, pair):
    rows = [(1, "The cat, the mat."), (2, None), (3, ""), (4, "x"), (4, "x")]
    found = sorted(tuple(r) for r in bpe.report_round_trip(documents(*rows), tokenizer_file()).collect())
    expected = []
    for doc, text in rows:
        ids = pair[1].encode(text or "", add_special_tokens=False).ids
        decoded = pair[1].decode(ids, skip_special_tokens=False)
        expected.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert found == sorted(expected)
    plain = {r["doc_id"]: r for r in bpe.encode_and_decode(documents(*rows), tokenizer_file()).collect()}
    assert plain[1]["ids"] == pair[1].encode(rows[0][1], add_special_tokens=False).ids and plain[2]["ids"] == []
    assert bpe.report_round_trip(documents(*rows).limit(0), tokenizer_file()).count() == 0


def test_vocabulary_is_not_part_of_the_library():
    assert os.path.dirname(tokenizer_file()) == os.environ["TOKENIZER_DIR"]
