import re
from collections import Counter

from orderlens.llm.quality_rules import Rule, judge


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({k for i, w in enumerate(windows) if w in often for k in range(i, i + 3)}),
    }


def test_measures_equal_brute_force(documents, words):
    texts = [
        None, "", "\n\n \t", "a b", "a b c", "a b c a b c", "x x x x x x", "a a a b a a a", "# * $\n# * $\r\n|<>&%",
        "é 😀 ü\n é 😀 ü", "end.\n\nend.\n end.", words(30_000, 4), (words(9, 1) + "\n") * 500, "nb\u00a0space",
    ]
    for row in judge(documents(*texts)).collect():
        assert {k: row.quality[k] for k in expected(None)} == expected(texts[row.doc_id]), row.doc_id


def test_verdict_follows_the_table(documents, words):
    prose = words(100, 1) + " the of and"
    docs = documents(prose, "too short", (words(10, 2) + "\n") * 20, prose + " #" * 60, None)
    judged = judge(docs)
    assert [r.kept for r in judged.orderBy("doc_id").collect()] == [True, False, False, False, False]
    assert judged.columns == [*docs.columns, "quality", "kept"]
    only_short = judge(judged, (Rule("n_words", most=2),))
    assert [r.doc_id for r in only_short.where("kept").orderBy("doc_id").collect()] == [1, 4]
    assert judge(docs.limit(0)).count() == 0
