import numpy as np

from reelmetrics.llm import text


def test_words_of_a_very_long_text_are_hashed_in_parts(monkeypatch):
    texts = ["One two", "", "three-four " * 30 + "x" * 200 + " end", "five", "é" * 100]
    joined = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(joined), np.uint8), np.cumsum([0, *map(len, joined)])
    whole = text.hash_words(data, offsets)
    monkeypatch.setattr(text, "CHUNK_BYTES", 20)
    parts = text.hash_words(data, offsets)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()
    assert whole[1].tolist() == [0, 2, 2, 64, 65, 66]
