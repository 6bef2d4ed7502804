"""Generate labelled examples from an unlabelled corpus by inserting synthetic PII into its text.

Hard negatives that resemble PII, such as dates, prices and versions, are inserted without a label.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from wordsway.llm.pii_patterns import Span, extract_digits, passes_luhn
from wordsway.llm.pii_segments import TRIGGER_PATTERN

# Templates by kind, with the PII span between < and >. Each # is replaced by a digit, and a field
# in braces is filled by _FIELD_SAMPLERS.
PII_TEMPLATES = {
    "email": (
        "<{word}@{word}.{tld}>",
        "<{word}.{word}@{word}.{tld}>",
        "<{word}##@{word}.{word}.{tld}>",
        "<{word}.##@{word}#.{word}.{tld}>",
        "<{Word}_{word}@{word}-{word}.{tld}>",
        "<{word} [at] {word} [dot] {tld}>",
        "<{word}(at){word}(dot){tld}>",
        "<{word} at {word} dot {tld}>",
        "<{word}.{word} AT {word} DOT {tld}>",
        "<{word} @ {word}.{tld}>",
        "mailto:<{word}@{word}.{tld}>",
    ),
    "ip": (
        "<{byte}.{byte}.{byte}.{byte}>",
        "<{byte}.{byte}.{byte}.{byte}>:####",
        "<{byte}[.]{byte}[.]{byte}[.]{byte}>",
        "<2001:{hex4}:{hex4}::{hex4}>",
        "<{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}>",
    ),
    "card": (
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<####.####.####.####>",
        "<37## ###### #####>",
        "<34#############>",
        "<36############>",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+#-###-###-####>",
        "<+## ## #### ####>",
        "<+## # ## ## ## ##>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "<0## #### ####>",
        "<0# ## ## ## ##>",
        "tel: <###-####>",
        "phone <##########>",
    ),
    "national_id": ("<###-##-####>", "SSN <#########>", "SSN: <### ## ####>"),
    "name": (
        "{title} <{Word} {Word}>",
        "{title} <{Word}>",
        "Dear <{Word} {Word}>,",
        "my name is <{Word} {Word}>",
        "Name: <{Word} {Word}>",
        "{title} <{Word} {Word}-{Word}>",
    ),
    "secret": (
        '{key} = "<{hex}>"',
        "{key}=<{hex}>",
        "{key}: <{code}>",
        "{key}=<{code}>",
        "password is <{Word}####>",
        "Bearer <{code}>",
        "<AKIA{CODE}>",
        "<ghp_{code}>",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#.#",
    "#.#.#",
    "v#.##.#",
    "version #",
    "{Word} #.#",
    "{WORD} {WORD}-{WORD} #.#",
    "{Word} ##, 20##",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "1#:##:##",
    "$##.##",
    "#,###,###",
    "# ### ###",
    "##%",
    "##.####",
    "19##-20##",
    "(20##)",
    "pp. ###-###",
    "## ## ##",
    "+#",
    "#+#=##",
    "{word}#",
    "{Word} ##",
    "ISBN 978-#-###-#####-#",
    "order ########",
    "################",
    "#### #### #### ####",
    "3##.{byte}.4##.{byte}",
    "{byte}.{byte}.{byte}.9##",
    "commit {hex}",
    "{hex}",
    "@{word}",
    "## @ $#",
    "{word} dot {word}",
    "name {word}",
    "name is {word}",
    "password {word}",
    "Dear {word}",
    "{word}=##",
    "http://{word}.{tld}/{word}/###",
)


def _string_sampler(alphabet: str, *lengths: int):
    return lambda rng, _: "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _choice_sampler(*options: str):
    return lambda rng, _: rng.choice(options)


_FIELD_SAMPLERS = {
    "#": _string_sampler(string.digits, 1),
    "word": lambda rng, words: rng.choice(words).lower(),
    "Word": lambda rng, words: rng.choice(words).capitalize(),
    "WORD": lambda rng, words: rng.choice(words).upper(),
    "byte": lambda rng, _: str(rng.randrange(256)),
    "hex4": _string_sampler("0123456789abcdef", 2, 3, 4, 4),
    "hex": _string_sampler("0123456789abcdef", 12, 16, 20, 32, 40, 64),
    "code": _string_sampler(string.ascii_letters + string.digits * 2, 12, 16, 24, 36),
    "CODE": _string_sampler(string.ascii_uppercase + string.digits, 16),
    "tld": _choice_sampler("com", "org", "net", "de", "fr", "es"),
    "title": _choice_sampler("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Dr"),
    "key": _choice_sampler(
        "password", "token", "secret", "api_key", "TOKEN", "PASSWORD"
    ),
}
# Used when a passage has no usable words.
_FALLBACK_WORDS = (
    "please write to us when the new report on this matter is ready and we will reply"
)


def _fill_template(
    template: str, rng: Random, words: Sequence[str], is_card: bool
) -> str:
    """Fill a template. At 13+ digits only cards pass Luhn, so the model can learn that feature."""
    while True:
        value = re.sub(
            r"#|{(\w+)}",
            lambda match: _FIELD_SAMPLERS[match[1] or "#"](rng, words),
            template,
        )
        if len(digits := extract_digits(value)) < 13 or passes_luhn(digits) == is_card:
            return value


def make_example(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert two synthetic values among words from the passage; return the text and PII spans."""
    context_words = [
        word for word in passage.split() if not re.search(TRIGGER_PATTERN, word)
    ]
    context_words = context_words or _FALLBACK_WORDS.split()
    words = [
        word for word in context_words if word.isascii() and word.isalpha()
    ] or _FALLBACK_WORDS.split()

    def sample_context(*counts: int) -> str:
        start = rng.randrange(len(context_words))
        return "".join(
            word + " " for word in context_words[start : start + rng.choice(counts)]
        )

    text, spans = sample_context(0, 2, 4, 6), []
    for _ in range(2):
        kind = rng.choice([*PII_TEMPLATES, *[None] * len(PII_TEMPLATES)])
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
            rng,
            words,
            kind == "card",
        )
        if kind:
            spans.append(
                Span(
                    kind, len(text) + value.index("<"), len(text) + value.index(">") - 1
                )
            )
        separator = rng.choice([" ", " ", " ", ", ", ". ", ".\n"])
        text += re.sub("[<>]", "", value) + separator + sample_context(0, 1, 3, 6)
    return text, spans
