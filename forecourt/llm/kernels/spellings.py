"""Augment labelled text with synthetic PII in varied formats and with non-PII hard negatives."""

import random
import re
import string

from forecourt.llm.kernels.patterns import CARD, EMAIL, IP, PHONE, Span

# Format templates per PII kind; None holds the negatives. See ``_expand_placeholder`` for the uppercase placeholders.
PII_TEMPLATES = {
    EMAIL: [
        "W@W.T",
        "W.W@W.T",
        "W.DD@WD.W.T",
        "W_W@W-W.T",
        "W+W@W.W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W[at]W.T",
    ],
    IP: ["B.B.B.B", "B.B.B.B", "B[.]B[.]B[.]B"],
    CARD: [
        *(separator.join(["DDDD"] * 4) for separator in ("", " ", "-", ".")),
        "DDDD DDDDDD DDDDD",
    ],
    PHONE: [
        "+D (DDD) DDD-DDDD",
        "+D-DDD-DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
        "DDD.DDD.DDDD",
    ],
    None: [
        *(
            "B",
            "DDDD",
            "DDDDDD",
            "B.DD",
            "D.D.",
            "D.B.D",
            "D,DDD,DDD",
            "B%",
            "$B",
            "+B",
            "(B)",
            "[B]",
        ),
        *("DDDD-DD-DD", "DD.DD.DDDD", "DD/DD/DDDD", "DD:DD", "DDDD-DDDD", "B-B"),
        *(
            "@W",
            "W @ B",
            "W.T",
            "www.W.T/W",
            "W-W-D.D",
            "W=H",
            '"H"',
            "W_H",
            "W | W",
            "W%%% W*** W###",
            "W&&& W$$$",
        ),
    ],
}


def augment(
    text: str, spans: list[Span], rng: random.Random, n_values: int = 4
) -> tuple[str, list[Span]]:
    """Insert up to ``n_values`` synthetic values at nearby word boundaries. About half are PII and get a span."""
    boundaries = [
        match.end() for match in re.finditer(r"(?<![0-9)]) (?![0-9(+])", text)
    ] or [0]
    first = rng.randrange(len(boundaries))
    candidates = boundaries[first : first + 3 * n_values]
    for pos in sorted(
        rng.sample(candidates, min(n_values, len(candidates))), reverse=True
    ):
        if any(span.start < pos < span.end for span in spans):
            continue
        kind = rng.choice([EMAIL, IP, CARD, PHONE]) if rng.random() < 0.5 else None
        value = "".join(
            _expand_placeholder(char, rng) for char in rng.choice(PII_TEMPLATES[kind])
        )
        inserted = value + rng.choice([" ", " ", " ", ", ", ". "])
        text, shift = text[:pos] + inserted + text[pos:], len(inserted)
        spans = [
            (
                span
                if span.start < pos
                else Span(span.kind, span.start + shift, span.end + shift)
            )
            for span in spans
        ]
        if kind:
            spans.append(Span(kind, pos, pos + len(value)))
    return text, spans


def _expand_placeholder(char: str, rng: random.Random) -> str:
    """Return a random digit (D), decimal byte (B), word (W), hex string (H) or TLD (T), or else ``char`` unchanged."""
    match char:
        case "D":
            return rng.choice(string.digits)
        case "B":
            return str(rng.randrange(rng.choice([10, 256, 256])))
        case "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        case "H":
            return rng.randbytes(rng.randint(4, 16)).hex()
        case "T":
            return rng.choice(["com", "org", "net", "edu", "de", "fr", "es", "io"])
    return char
