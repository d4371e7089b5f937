"""Small test corpora and pure-Python helpers. All text in this module is synthetic."""

import random
import re
from collections import Counter

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\v\f ",
        "one",
        "two words",
        "Three  WORDS\there ",
        "12 345 -- 6.7",
    ),
    "ÉCOLE École école straße İstanbul ΟΔΟΣ ﬁn é ́x",
    "no break em\u0085next line\x1cfile \x00 nul \x7f",
    "漢字だけの文章です。😀😀 ▁marked▁▁ \U0010ffff �",
    "<|endoftext|> <s> </s> <unk> a<|startoftext|>b it's \"quoted\" 'll",
    "same line\nsame line\n\n \n \nsame line \nsame line\r\nsame line",
    "a b c d e " * 7 + "#*$%&|<> end",
    "x" * 20_000,
    " " * 300 + "spaces" + " " * 41,
]


def generate_text(rng, num_words, vocabulary=3000):
    """Generate random text from a mix of stopwords and content words."""
    stopwords = ["the", "a", "of", "and", "is"]
    return " ".join(
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else f"w{rng.randrange(vocabulary)}"
        )
        for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return edge-case rows with `doc_id`, `text`, `lang`, `source` and `n_chars` values."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, 80) for _ in range(4)),
    ]
    rows = [
        (i - 3, text, ["en", "de", None][i % 3], ["s", None, "t", "s"][i % 4], None)
        for i, text in enumerate(texts)
    ]
    null_id_rows = [
        (None, generate_text(rng, 50), "en", "s", 0),
        (None, None, None, None, None),
    ]
    duplicate_id_rows = [
        (2**62 + 1, generate_text(rng, 40), "en", "t", 1) for _ in range(2)
    ]
    return [
        *rows,
        rows[-1],
        rows[-1],
        (500, texts[-2], "en", "s", 2),
        *null_id_rows,
        *duplicate_id_rows,
    ]


def make_documents(spark, texts):
    """Create a document DataFrame from `texts`, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_id_text_pairs(docs):
    """Collect (ID, text) pairs in ascending order, null IDs first. Null text becomes empty."""
    pairs = [
        (doc_id, text or "") for doc_id, text in docs.select("doc_id", "text").collect()
    ]
    return sorted(
        pairs, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1].encode())
    )


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_component_ids(ids, values, has_edge):
    """Return the minimum ID in each row's connected component, comparing distinct values pairwise."""
    distinct_values, root_by_value = list(set(values)), {}
    for start in distinct_values:
        frontier = [] if start in root_by_value else [start]
        root_by_value.setdefault(start, start)
        while frontier:
            value = frontier.pop()
            neighbours = [
                other
                for other in distinct_values
                if other not in root_by_value and has_edge(value, other)
            ]
            root_by_value |= dict.fromkeys(neighbours, start)
            frontier += neighbours
    min_id_by_root = {}
    for doc_id, value in zip(ids, values):
        if doc_id is not None:
            min_id_by_root[root_by_value[value]] = min(
                doc_id, min_id_by_root.get(root_by_value[value], doc_id)
            )
    return [min_id_by_root.get(root_by_value[value]) for value in values]


def row_counts(rows):
    """Count the occurrences of each distinct row in a DataFrame or iterable."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
