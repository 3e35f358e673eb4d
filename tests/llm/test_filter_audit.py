"""The filter report against applying the filters one after another to rows made up for the test."""

from __future__ import annotations

import re
from itertools import permutations

from minutely.llm import filter_audit


def _failed(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    outcomes = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                re.search(r"[#$%&*|]", text), is_copy)
    return "".join(f for f, failed in zip("ABCDE", outcomes) if failed)


def test_report_equals_filtering_in_every_order(spark):
    good = " ".join(f"w{k}" for k in range(60))
    texts = [good, good, good + " #", "SHOUT " * 60, "few words", "few words", "few | WORDS", "", None, good + " Été", good]
    docs = [(k, t, ("a", "b", None)[k % 3], "x") for k, t in enumerate(texts)]
    labels = [(k, k % 2, int(k % 4 == 0)) for k in range(8)]
    report = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string, part string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    failed = {k: _failed(t or "", (t or "") in [x or "" for x in texts[:k]]) for k, t in enumerate(texts)}
    want, shapley = {}, {}
    for part in ("a", "b", ""):
        own = [k for k, _, source, _ in docs if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in failed[k]]
                redundant = [k for k in own if f in failed[k] and k not in left]
                left = [k for k in left if k not in gone]
                want[part, order, step] = (
                    len(left), len(gone), len(redundant), sum(failed[k] == f for k in own),
                    sum(k < 8 and k % 2 == 1 for k in gone), sum(k < 8 and k % 4 == 0 for k in gone))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in report} == {
        key: (*figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in want.items()}


def test_no_documents_give_no_report(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
