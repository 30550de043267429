"""How much of each form of personal data the trained field finds in made-up texts it never saw."""

import random
import string

import pytest

from nightlake.llm import pii
from nightlake.llm.pii_examples import EXAMPLES

ALL = string.ascii_letters + string.digits
# All keys, passwords and numbers are made up at random.
FORMS = {
    "hex key": lambda d: 'token = "' + "".join(d.choices("0123456789abcdef", k=40)) + '"',
    "password": lambda d: "password: " + "".join(d.choices(ALL, k=10)),
    "mixed secret": lambda d: "".join(d.choices(ALL, k=40)),
    "prefixed key": lambda d: d.choice(["sk_live_", "ghp_", "AKIA", "xoxb-"]) + "".join(d.choices(ALL, k=24)),
    "phone": lambda d: f"({d.randint(201, 989)}) 555-{d.randint(100, 199):04}",
}
WORDS = "the of and in river house Licence number version report was held for many years on".split()


@pytest.fixture(scope="module")
def field():
    return pii.train(EXAMPLES)


@pytest.mark.parametrize("form", FORMS)
def test_most_of_each_form_is_found(field, form):
    draw = random.Random(form)
    texts, places = [], []
    for _ in range(300):
        before, said = " ".join(draw.choices(WORDS, k=8)) + " ", FORMS[form](draw)
        texts.append(before + said + " " + " ".join(draw.choices(WORDS, k=8)))
        places.append((len(before), len(before) + len(said)))
    found = pii.field_spans(texts, field)
    hits = sum(any(s < end and e > start for s, e, _ in spans) for spans, (start, end) in zip(found, places))
    assert hits >= 0.9 * len(texts)


def test_plain_texts_stay_clean(field):
    draw = random.Random(2)
    harmless = ["(1999)", "3.5", "12,000", "2024-01-31", "room 12b", "password: forgotten", "key: value", "Internationalisation", "page 7", "10:45", "A4"]
    texts = [" ".join(draw.choices(WORDS + harmless, k=60)) for _ in range(300)]
    assert sum(map(len, pii.field_spans(texts, field))) <= 3
