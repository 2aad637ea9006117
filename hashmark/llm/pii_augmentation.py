"""Augment the tagger's training passages with synthetic PII and similar-looking non-PII values (hard negatives).

Regex-derived labels only cover formats that the patterns already match. Inserting synthetic values into
corpus text teaches the tagger other formats, as well as which values to ignore.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from hashmark.llm.pii_patterns import Span

# Placeholders: # is a digit, O an octet (0-255), W a word, T a top-level domain, X a random key and P punctuation.
PII_TEMPLATES = {
    "email": [
        *("W@W.T", "W.##@W#.W.T", "W.W@W.T", "W_W#@W-W.T"),
        *(
            "W [at] W [dot] T",
            "W.W[at]W[dot]T",
            "W (at) W (dot) T",
            "W(at)W.T",
            "W## [at] W.T",
            "W at W dot T",
        ),
    ],
    "ip": ["O.O.O.O", "O[.]O[.]O[.]O", "O.O.O[.]O"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "###############",
    ],
    "phone": [
        *("+# (###) ###-####", "+## ## #### ####", "+###########"),
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "#-###-###-####",
            "## ## ## ## ##",
        ),
    ],
    "ssn": ["###-##-####"],
}
NON_PII_TEMPLATES = [
    *(
        "#",
        "##.",
        "###",
        "####",
        "######",
        "#########",
        "#.#.",
        "#.#.#",
        "##%",
        "$###.##",
        "#,###,###",
        "#.########",
    ),
    *(
        "####-##-##",
        "####-##-## ##:##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "(####)",
        "[##]",
        "#### ####",
    ),
    *(
        "@W",
        "W.T",
        "at W",
        "W at W.",
        "(W)",
        "[W]",
        "W-W",
        "X",
        "W=X",
        'W = "X"',
        "P",
        "WPPP",
        "P W P",
    ),
]
TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "io", "de", "fr", "es"]

Passage = tuple[str, Sequence[Span]]


def augment_passages(passages: Sequence[Passage], count: int) -> Iterator[Passage]:
    """Yield ``count`` passages by cycling through the input, inserting one or two synthetic values into most."""
    rng = random.Random(0)
    for text, spans in islice(cycle(passages or [("", [])]), count):
        text = text or _render_template(" ".join("W" * 12), rng)
        if not spans and rng.random() < 0.85:
            kind = rng.choices(
                list(PII_TEMPLATES),
                [len(templates) + 2 for templates in PII_TEMPLATES.values()],
            )[0]
            text, spans = _insert_value(
                text,
                spans,
                _render_template(rng.choice(PII_TEMPLATES[kind]), rng),
                kind,
                rng,
            )
        if rng.random() < 0.6:
            text, spans = _insert_value(
                text,
                spans,
                _render_template(rng.choice(NON_PII_TEMPLATES), rng),
                None,
                rng,
            )
        yield text, spans


def _insert_value(
    text: str, spans: Sequence[Span], value: str, kind: str | None, rng: random.Random
) -> Passage:
    """Insert ``value`` before a random word in the first half of the passage and update the spans."""
    word_starts = [
        match.end() for match in re.finditer(r"^|\s", text[: len(text) // 2])
    ]
    offset = rng.choice(
        [
            pos
            for pos in word_starts
            if not any(span.start < pos < span.end for span in spans)
        ]
        or [len(text)]
    )
    insertion = value + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
    spans_before = [span for span in spans if span.start < offset]
    spans_after = [
        Span(span_kind, start + len(insertion), end + len(insertion))
        for span_kind, start, end in spans
        if start >= offset
    ]
    new_spans = [Span(kind, offset, offset + len(value))] if kind else []
    return text[:offset] + insertion + text[offset:], [
        *spans_before,
        *new_spans,
        *spans_after,
    ]


def _render_template(template: str, rng: random.Random) -> str:
    def render_char(char: str) -> str:
        match char:
            case "#":
                return rng.choice(string.digits)
            case "O":
                return str(rng.randrange(rng.choice([10, 256, 256])))
            case "W":
                return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
            case "T":
                return rng.choice(TOP_LEVEL_DOMAINS)
            case "X":
                letters = rng.choice(
                    ["abcdef", string.ascii_uppercase, string.ascii_letters]
                )
                return "".join(
                    rng.choices(letters + string.digits, k=rng.randint(8, 24))
                )
            case "P":
                return rng.choice(string.punctuation)
        return char

    return "".join(map(render_char, template))
