"""Spelling variants against comparing every word with every other."""

import collections
import random

from tripmart.llm.spelling_variants import near_words, one_edit_apart, spelling_variants, word_runs


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, letter in enumerate(short) if letter != long[i]), len(short))
    return short[i:] == long[i + 1 :] or short[i + 1 :] == long[i + 1 :]


def made_up_words(chance, count):
    """Words of few letters, so that many are close, some with letters beyond ASCII."""
    return {"".join(chance.choice("abéÿ") for _ in range(chance.randint(7, 10))) for _ in range(count)}


def test_scan_of_a_sorted_list():
    chance = random.Random(4)
    for same in (0, 1, 3):
        words = sorted("a" * same + word for word in made_up_words(chance, 400))
        found = list(one_edit_apart(words, same))
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and near(a, b)}


def test_near_words(spark):
    words = sorted(made_up_words(random.Random(5), 600))
    rows = near_words(spark.createDataFrame([(word, 1) for word in words], "word string, n long")).collect()
    found = collections.Counter(frozenset((row.a, row.b)) for row in rows)
    assert found == collections.Counter(frozenset((a, b)) for i, a in enumerate(words) for b in words[i + 1 :] if near(a, b))


def expected(words, ratio=10):
    counts = {word: n for word, n in collections.Counter(words).items() if word and len(word) >= 7 and n >= 2}
    close = {word: [other for other in counts if near(word, other)] for word in counts}
    forms = {}
    for word, others in close.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    out = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, form, root, counts[word], len(close[word]), form and counts[form]))
    return out


def test_forms_and_roots(spark):
    chance = random.Random(6)
    words = [word for word in made_up_words(chance, 150) for _ in range(chance.choice((1, 2, 3, 30, 400)))]
    words += [None, "", "short"] + ["chained"] * 2 + ["chainedd"] * 20 + ["chaineddd"] * 200 + ["chainedddd"] * 2000
    found = [tuple(row) for row in spelling_variants(spark.createDataFrame([(word,) for word in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(words)
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Ünder-standing ÀBCDEFG3abcdefgh Straßen×÷x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(row) for row in word_runs(docs, 7).collect()] == [(1, "standing"), (1, "Àbcdefg"), (1, "abcdefgh"), (1, "straßen×÷x")]
