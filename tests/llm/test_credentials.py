import hashlib
import re

from reelmetrics.llm import credentials

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Made up for this test; no system knows these.
KEY, SHARED, OPAQUE = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "Zx9" * 12


def _base(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def test_spans_and_owners(spark, documents):
    rows = [
        (1, f"é {KEY} x {KEY}AKIA", "en", "a"), (2, f'Token: "{SHARED}" AKIA12', "en", "a"), (3, f"{SHARED}", "en", "b"),
        (4, "secret=token: abcdefgh password = 'hunter2hunter2' api_key=abc", "en", None), (5, None, "en", "a"), (6, "", "en", "a"),
        (7, f"id {OPAQUE} end", "en", "a"), (8, f"password=secret={SHARED}", "en", "a"), (8, f"password=secret={SHARED}", "en", "a"),
        (9, "token=" * 300, "en", "c"),
    ]
    found = credentials.report_secrets(documents(*rows)).collect()
    assert sorted((r["doc_id"], r["base_sha256"]) for r in found) == sorted(
        (d, hashlib.sha256(_base(t).encode()).hexdigest()) for d, t, *_ in rows)
    for row in found:
        kinds = [span.split(":")[0] for span in _base(dict((d, t) for d, t, *_ in rows)[row["doc_id"]]).split(",")]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(map(kinds.count, ("assign", "access", "hex")))
    by_id = {r["doc_id"]: r for r in found}
    assert all(r["spans"] == _base(rows[d - 1][1]) for d, r in by_id.items() if d < 7)
    assert by_id[7]["spans"] == f"opaque:3:{3 + len(OPAQUE)}" and by_id[7]["n_live"] == 1
    assert (by_id[3]["n_live"], by_id[3]["n_example"]) == (0, 1)
    # Documents 2, 3 and both copies of 8 hold the shared value.
    assert (by_id[3]["most_documents"], by_id[7]["most_documents"], by_id[5]["most_documents"]) == (4, 1, 0)
    # The opaque string becomes a mere example once a second owner has it.
    again = credentials.report_secrets(documents(*rows, (10, OPAQUE, "en", "b"))).where("doc_id = 7").first()
    assert again["spans"] == ""
    assert credentials.report_secrets(documents(*rows).limit(0)).count() == 0


def test_a_list_of_checksums_takes_time_in_proportion(spark, documents):
    text = "".join(f"{i:032x}  file\n" for i in range(80_000))
    found = credentials.report_secrets(documents((1, text))).first()
    assert (found["n_hex"], found["base_sha256"]) == (80_000, hashlib.sha256(_base(text).encode()).hexdigest())
