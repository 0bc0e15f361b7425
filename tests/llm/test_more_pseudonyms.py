"""Further kinds of personal data; all of it is made up."""

import re

from tessera.llm import pseudonyms


def test_social_security_numbers_turn_back(spark):
    texts = [f"no. {a}-{b:02}-{a * 7 % 9999 + 1:04}." for a in range(100, 140) for b in (1, 45)] + ["no. 000-12-3456.", "no. 123-00-3456.", "9-123-45-6789"]
    rows = spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(texts)], "doc_id long, text string, _found string, n_replaced int")
    hidden = pseudonyms.pseudonymize(rows, "key").cache()
    new = {r.doc_id: r.text for r in hidden.collect()}
    assert hidden.where("_found = 'mine'").count() == len(texts)
    assert all(re.fullmatch(r"no\. (?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}\.", new[i]) and new[i] != texts[i] for i in range(80))
    assert len({new[i] for i in range(80)}) == 80 and [new[i] for i in (80, 81, 82)] == texts[80:]
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymize(hidden, "key", inverse=True).collect()}
    assert [back[i] for i in range(len(texts))] == texts


def test_bearer_tokens_and_accented_addresses_are_hidden(spark):
    texts = ["Authorization: Bearer abcDEF123ghiJKL456mno end", "the bearer responsibilities of all", "müller@example.org wrote", "to a.b@exämple.de now"]
    found = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"Authorization: Bearer [0-9a-f]{21} end", found[0]) and found[1] == texts[1]
    assert re.fullmatch(r"[0-9a-f]{12}@pseudonym\.invalid wrote", found[2]) and re.fullmatch(r"to [0-9a-f]{12}@pseudonym\.invalid now", found[3])
