import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from cardflow.llm.spelling import spelling_forms, spelling_variants, with_roots

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def plainly(counts, dominance=5):
    """Form, root, near words and the form's count of each word, comparing all words by their deletions."""
    near, holes = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            less = word[:i] + word[i + 1 :]
            holes[i, less].add(word)
            if less in counts:
                near[word].add(less)
                near[less].add(word)
    for words in holes.values():
        for word in words:
            near[word] |= words - {word}
    forms = {}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= dominance * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


# Made-up texts: misspelt words, accents, capitals, ties, a very long word, texts without words.
TEXTS = (
    ["believe " * 200, "beleive believ belive, BELIEVE believé " * 6, "bélieve-bélieve\nbelievee " * 7, "letter letters lettter lettre " * 5]
    + ["Straße Strasse strasses ×ab÷cd " * 9, "y" * 700 + " " + "y" * 701] * 5
    + [None, "", " \n 123 ", "short words only", "banana bananas " * 30, "bananass " * 5, "ananas ananass " * 8]
)


def test_variants_equal_a_comparison_of_all_words(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, word string, n int")
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for t in TEXTS for w in RUN.findall((t or "").translate(small)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert found(spelling_variants(docs)) == plainly(counts)


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.text("abé", min_size=3, max_size=7), st.integers(1, 400), min_size=1, max_size=120))
def test_blocks_cut_into_parts_find_the_same(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(with_roots(spelling_forms(words, least_letters=3, block_words=4))) == plainly(counts)


def test_chains_end_at_the_last_form(spark):
    words = spark.createDataFrame([(f"chain{'x' * i}", 5 ** (7 - i)) for i in range(7)], "word string, n long")
    assert {r.root for r in with_roots(spelling_forms(words, least_letters=5)).collect()} == {"chain"}


def test_nothing_gives_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
