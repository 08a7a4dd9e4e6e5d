"""All persons, addresses and numbers here are made up for the tests."""

import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import personal_data as pd_

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HOLDS = {"email": lambda m: True, "ip": pd_._is_address, "card": pd_._is_card, "phone": pd_._is_phone}


def plain(text):
    return [(k, m.start(), m.end()) for k, form in FORMS.items() for m in re.finditer(form, text) if HOLDS[k](m.group())]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a1.@+- (2é5", max_size=40))
def test_entities_match_their_plain_patterns(text):
    assert pd_.find_entities(text) == plain(text)


def test_checks():
    assert pd_._is_card("4111 1111-1111 1111") and not pd_._is_card("4111 1111 1111 1112") and not pd_._is_card("0" * 20)
    assert pd_._is_address("001.2.3.255") and not pd_._is_address("1.2.3.256") and pd_._is_address("0" * 9000 + ".1.1.1")
    assert pd_._is_phone("+1 (555) 0100") and not pd_._is_phone("+1 234")


def made_up_words(rng, n):
    return ["".join(rng.choices("bdfgklmnprst", k=3)) + "".join(rng.choices("aeiou", k=3)) for _ in range(n)]


def revealing(docs, share=0.8):
    """Words that disclose enough of an entity with which they share two documents, from all pairs of both."""
    words = [pd_.distinct_words(t or "") for t in docs]
    held = [{(t or "")[s:e] for _, s, e in pd_.find_entities(t or "")} for t in docs]
    n, found = len(docs), set()
    for entity in set().union(*held):
        own = [i for i in range(n) if entity in held[i]]
        for word in set().union(*(words[i] for i in own)):
            t, b = sum(word in w for w in words), sum(word in words[i] for i in own)
            if b > 1 and math.log(n * b / (len(own) * t)) >= share * math.log(n / len(own)):
                found.add(word)
    return found


def letters(rng):
    """Letters that greet one person and end, much later, with the same number; others write about all kinds of things."""
    common = made_up_words(rng, 60)
    texts = [f"Dear Zorblax {' '.join(made_up_words(rng, 60))} {' '.join(common[:20])} call +1 555 0100 99" for _ in range(20)]
    texts += [f"Dear all {' '.join(made_up_words(rng, 30))} {' '.join(rng.sample(common, 30))} call" for _ in range(300)]
    texts += [f"{' '.join(rng.sample(common, 9))} a{i}@mail.example.org {common[i]}" for i in range(9)]
    return [*texts, "Once zorblax wrote alone", None, "", ""]


def test_words_that_reveal_an_entity(spark):
    texts = letters(random.Random(4))
    wanted = revealing(texts)
    assert "zorblax" in wanted and "dear" not in wanted and "call" not in wanted
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `text hash` string")
    found = pd_.personal_spans(docs).collect()
    assert len(found) == len(texts)
    terms = {texts[r["id"]][s["start"] : s["end"]].lower() for r in found for s in r["spans"] if s["kind"] == "term"}
    assert terms == wanted
    clean = {r["doc_id"]: r for r in pd_.sanitise(docs).collect()}
    alone = texts.index("Once zorblax wrote alone")
    assert clean[alone]["text"] == "Once [TERM] wrote alone" and clean[alone + 1]["text"] is None
    assert clean[0]["text"].startswith("Dear [TERM] ") and clean[0]["text"].endswith(" call [PHONE]")
    assert clean[25]["text"] == texts[25] and clean[25]["text hash"] == "x"


def test_copies_show_nothing_new(spark):
    """Rare words of a text that was copied with small changes stay, although they always meet its address."""
    rng = random.Random(6)
    body = made_up_words(rng, 200)
    copies = [" ".join([*body[:i], f"changed{i}", *body[i + 1 :], "a@b.example.org"]) for i in range(60)]
    others = [" ".join(made_up_words(rng, 50)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(copies + copies[:9] + others)), "doc_id long, text string")
    found = pd_.personal_spans(docs).collect()
    assert {s["kind"] for r in found for s in r["spans"]} == {"email"}


def test_report_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a@b.co 1.2.3.4"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in pd_.span_report(pd_.personal_spans(docs)).collect()}
    assert (found[1]["n_email"], found[1]["n_ip"], found[1]["spans"]) == (1, 1, "email:0:6,ip:7:14")
    assert (found[2]["n_phone"], found[2]["spans"]) == (0, "")
    assert pd_.personal_spans(docs.limit(0)).collect() == []
    assert pd_.sanitise(docs.limit(0)).collect() == []
