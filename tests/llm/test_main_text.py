"""Article text of pages with ordinary, careless and hostile markup."""

import itertools
import math
import random

import pytest

from tideline.llm.main_text import Model, article_probabilities, main_text, train
from tideline.llm.page_samples import sample_pages
from tideline.llm.page_tree import Block, features, parse

LONG = "The harbour was closed for the whole winter, and no ship came in before the ice broke."


@pytest.fixture(scope="module")
def model():
    return train(sample_pages(600, seed=5))


@pytest.mark.parametrize(("inside", "text"), [
    ('<p>See the <a class="related">other study</a>, which</p>', "See the other study, which"),
    ('<p>read <a class="main-link">this story</a>, then</p>', "read this story, then"),
    ('<p>H<sub class="ad">2</sub>O and <my-mark>sal</my-mark>t</p>', "H2O and salt"),
    (f"<svg width=1 /><p>{LONG}</p>", LONG),
    (f"<svg><p>{LONG}</p>", LONG),
    (f"<p>{LONG}</p><svg><svg><text>a</text></svg><text>b</text></svg><noscript>c</noscript><p>{LONG}</p>", f"{LONG} {LONG}"),
    (f"<noscript><p>{LONG}</p><noscript>no</noscript>", LONG),
    (f"<select><option>one<option>two</select><p>{LONG}</p>", LONG),
    (f'<p>{LONG}</p><div class="comment">A comment inside</div>', LONG),
    (f"<p>{LONG}</p><!-- never closed <p>{LONG}</p>", LONG),
])
def test_markup_inside_an_article(model, inside, text):
    assert main_text(f"<html><body><article>{inside}</article></body></html>", model) == text


def test_very_long_and_deep_pages(model):
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000 + "</article>", model) == " ".join([LONG] * 20_000)
    assert parse("<svg>" * 20_000 + "<noscript>" * 20_000 + "x")[0].texts == [(0, "x")]
    main_text("<div>" * 5_000 + LONG, model)


def test_probabilities_equal_enumeration():
    rng = random.Random(4)
    for _ in range(60):
        blocks = [Block(rng.randrange(i) if i else -1, rng.choice("pqr"), frozenset(), "", chars=rng.choice((0, 9, 50))) for i in range(rng.randint(1, 9))]
        found = features(blocks)
        enter, stay = rng.uniform(0.05, 0.95), rng.uniform(0.05, 0.95)
        model = Model({f: rng.uniform(-2, 2) for f in itertools.chain(*found)}, ((1 - enter, enter), (1 - stay, stay)))
        total, article = 0.0, [0.0] * len(blocks)
        for labels in itertools.product((0, 1), repeat=len(blocks)):
            weight = math.exp(sum(model.odds[f] for fs, label in zip(found, labels) if label for f in fs))
            for b, label in zip(blocks, labels):
                weight *= model.follows[labels[b.parent]][label] if b.parent >= 0 else 1
            total += weight
            article = [a + weight * label for a, label in zip(article, labels)]
        assert article_probabilities(blocks, model) == pytest.approx([a / total for a in article])
