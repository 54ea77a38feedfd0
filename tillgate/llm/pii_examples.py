"""Generate labelled PII training examples from an unannotated corpus.

Corpus excerpts give the tagger examples of ordinary text. Pattern matches in them are used as labels, and synthetic
PII is injected in formats that the patterns miss, along with similar-looking non-PII values as hard negatives.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.pii_patterns import Span, find_pattern_spans
from tillgate.llm.texts import select_keyed_texts
from tillgate.operators.sampling import bounded_sample

# Templates for synthetic values. W is a word, # a digit, X a hexadecimal digit and B an integer from 0 to 255.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W_##@W.W.net",
        "W.##@W#.W.W",
        "W [at] W [dot] com",
        "W.W [at] W.org",
        "W(at)W.net",
        "W (at) W (dot) W",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "2001:XXX:XXXX:XXXX:XXXX:XXXX:XXX:XXXX",
        "fe80::XXXX:XXXX:XXXX:XXXX",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #######",
    ),
    "national_id": ("###-##-####", "###.###.###-##"),
}
NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "#.#.#",
        "v#.##",
        "##%",
        "$###.##",
        "#,###,###",
        "(####)",
        "[##]",
        "####-####",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##:##",
        "##:##:##",
        "@W",
        "W.com",
        "https://W.org/W",
        "(W)",
        "[W]",
        "at W.",
    ),
    *("X" * 8, "X" * 32, '"' + "X" * 40 + '"', "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX"),
    *("W W W W W W W W", "W, W. W W W, W W.", "W W-W W's W W"),
)
_EXCERPT_LENGTH = 120
_EXAMPLES_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def generate_synthetic_examples(docs: DataFrame, count: int = 6000) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` from random document excerpts. Empty input returns no rows."""
    texts = select_keyed_texts(docs)
    excerpts_per_doc = math.ceil(count / max(texts.count(), 1))
    start = (
        F.pmod("seed", F.greatest(F.length("text") - _EXCERPT_LENGTH, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = (
        texts.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(excerpts_per_doc)))
        )
        .withColumn("seed", F.xxhash64("doc_id", "text_hash", "draw"))
        .select(
            "seed",
            F.make_valid_utf8(F.substring("text", start, _EXCERPT_LENGTH)).alias(
                "text"
            ),
        )
    )

    def build_examples(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            examples = (
                _build_example(text, random.Random(seed))
                for seed, text in batch.itertuples(index=False)
            )
            yield pd.DataFrame(
                [(text, [span._asdict() for span in spans]) for text, spans in examples]
            )

    return bounded_sample(excerpts, count).mapInPandas(build_examples, _EXAMPLES_SCHEMA)


def _build_example(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Return the excerpt and its spans, inserting one synthetic value between words if no pattern matches."""
    if spans := find_pattern_spans(excerpt):
        return excerpt, spans
    words = re.findall(r"[^\W\d_]{2,12}", excerpt.lower()) or ["sam"]
    generators = {
        "W": lambda: rng.choice(words) if rng.random() < 0.5 else _random_word(rng),
        "#": lambda: rng.choice("0123456789"),
        "X": lambda: rng.choice("0123456789abcdef"),
        "B": lambda: str(rng.randrange(256)),
    }
    kind = rng.choice([*PII_TEMPLATES, None, None, None])
    template = rng.choice(PII_TEMPLATES.get(kind, NON_PII_TEMPLATES))
    value = re.sub("[W#XB]", lambda match: generators[match[0]](), template)
    value = value.upper() if rng.random() < 0.1 else value

    start = rng.choice([0, *(match.end() for match in re.finditer(r"\s", excerpt))])
    separator = rng.choice((" ", " ", " ", ". ", ", ", "\n", ".\n", "! ", "; ", "* "))
    return excerpt[:start] + value + separator + excerpt[start:], (
        [Span(kind, start, start + len(value))] if kind else []
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
