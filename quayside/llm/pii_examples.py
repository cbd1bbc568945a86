"""Synthetic training sentences containing PII and hard negatives.

Corpora have no labelled spans, so the default model is trained on these examples. All values are randomly generated.
"""

import random
import re
import string
from collections.abc import Iterator

from quayside.llm.pii_features import STREET_WORDS
from quayside.llm.pii_patterns import Span, extract_digits, luhn_sum

Example = tuple[str, list[Span]]

# Template syntax: '#' is a digit, '<name>' is a value from ``_VALUE_GENERATORS``, '{a|b}' is a random choice,
# and '«' and '»' delimit the entity.
_ENTITY_TEMPLATES = {
    "email": [
        "{||mail |contact: }«<word>{|.<word>|_<word>|.##|##}@<word>{|#|.<word>|-<word>}.<tld>»",
        "«<word>{|.<word>|##} at <word> dot <tld>»",
        "«<word>{|.<word>|##} [at] <word> [dot] <tld>»",
        "«<word>{|.<word>|##}(at)<word>(dot)<tld>»",
        "«<word>{|.<word>|##} @ <word>.<tld>»",
    ],
    "ip": [
        "{||from |host }«<byte>.<byte>.<byte>.<byte>»",
        "«<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>:<hex4>»",
        "«{2001:db8|2001:<hex4>|fe80}::<hex4>{|:<hex4>}»",
    ],
    "card": [
        "{||card }«{################|###############|#### #### #### ####|####-####-####-####}»",
        "«####.####.####.####»",
    ],
    "phone": [
        "{||call |tel. |phone: }«+{#|##} {(###) ###-####|### ### ####|## #### ####|###-###-####}»",
        "{||call |tel. |phone: }«{(###) ###-####|###-###-####|###.###.####|1-###-###-####}»",
        "{call|tel.|phone:|fax|mobile:} «0{# ## ## ## ##|## #### ####|###/#######|##########}»",
    ],
    "secret": [
        "{password|passwd|pwd|secret|token|api_key|Password|PASSWORD}{=|: | = |:}«{<hex>|<code>|<word>###}»",
        '{password|secret|token|api_key|secret_key|TOKEN}{=|: | = }"«{<hex>|<code>}»"',
        "{password|secret|token|api_key}{=|: | = }'«{<hex>|<code>}»'",
        "«AKIA<capitals>»",
        "«{ghp_|sk_live_|xoxb-}{<code>|<letters>}»",
    ],
    "ssn": ["{||SSN |ssn: }«###-##-####»"],
    "iban": [
        "{|IBAN |IBAN: }«{DE|FR|ES|GB|NL}## #### #### #### #### {##|####}»",
        "IBAN{|:} «{DE|ES}####################»",
    ],
    "name": [
        "{Mr|Mrs|Ms|Dr|Prof}{|.} «<Word>{|| <Word>| <Word>-<Word>}»",
        "{my name is|My name is|Name:|name:} «<Word> <Word>»",
    ],
    "address": [
        "{|at }«{#|##|###|####} <Word>{|| <Word>} {" + "|".join(STREET_WORDS) + "}»"
    ],
    "birthdate": [
        "{born|born on|date of birth:|DOB:|DOB} «{##/##/19##|19##-##-##|##.##.19##|#/##/20##}»"
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    "{#|##|###|####|19##|20##|#####|######|#######|#########|##########|#.#|#.##|##%|$##.##|#,###|###,###,###}",
    "{|on |since |updated }{20##-##-##|##/##/20##|##.##.20##|##/##/19##|##:##|##:##:##|19##-20##}",
    "{version|Version|v|release|<word>|<Word>|<WORD>|<WORD>-<WORD>|<Word>,} {#|#.#|#.#|#.#.#|#.##.###}",
    "{|order |ref |ISBN }{################|#### #### #### ####|####-####-####-####|##############|978-#-###-#####-#}",
    "{<byte>.<byte>.<byte>|9##.<byte>.<byte>.<byte>|<byte>.<byte>.3##.<byte>|<byte>.7##.<byte>.4##}",
    "{|commit |id=|sha }{<hex>|<hex4>|<word>#|<WORD>-###|<word>##}",
    "{#|##|###} {<word>|<Word>|<Word> <Word>|<Word> <word>|<Word> <Word> <Word>}",
    "{#|##|###} {#|##|###|####} {#|##|###}{| ##| ### ##}",
    "{the|a|your|<word>} {password|secret|token|key|name|dot|Key|Name|TOKEN|DR|ms|dr}{|.|,} {is|of|<word>|<word>}",
    "<word> {name|key|dot|secret}. <Word> <word>",
    "{@<word>|<word> @ ##|+#|+## <word>|(####)|[##]|#st|#th|#x#}",
]
_COMMON_WORDS = "the of and to in a is that for it on with as at by from de la en el der die und le les que".split()


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


_VALUE_GENERATORS = {
    "word": lambda rng: _random_string(rng, string.ascii_lowercase, 3, 10),
    "Word": lambda rng: _random_string(rng, string.ascii_lowercase, 3, 10).title(),
    "WORD": lambda rng: _random_string(rng, string.ascii_uppercase, 2, 6),
    "tld": lambda rng: rng.choice(["com", "org", "net", "edu", "de", "fr", "io"]),
    "byte": lambda rng: str(rng.randrange(256)),
    "hex4": lambda rng: f"{rng.randrange(2**16):x}",
    "hex": lambda rng: _random_string(rng, "0123456789abcdef", 12, 48),
    "code": lambda rng: _random_string(
        rng, string.ascii_letters + string.digits * 2, 10, 40
    ),
    "letters": lambda rng: _random_string(rng, string.ascii_letters, 16, 40),
    "capitals": lambda rng: _random_string(
        rng, string.ascii_uppercase + "234567", 16, 16
    ),
}


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield labelled sentences with one or two entities or hard negatives surrounded by filler words."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, variants in _ENTITY_TEMPLATES.items()
        for template in variants
    ]
    templates += [(None, template) for template in _HARD_NEGATIVE_TEMPLATES] * 2
    for _ in range(count):
        text, spans = _generate_filler_text(rng), []
        for kind, template in rng.choices(templates, k=rng.choice([1, 1, 2])):
            prefix, entity, suffix = _render_template(
                rng, template if kind else f"«{template}»", kind
            )
            if kind:
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
            text += (
                prefix
                + entity
                + suffix
                + rng.choice([" ", " ", " ", ". ", ", ", ".\n", "\n"])
                + _generate_filler_text(rng)
            )
        yield text, spans


def _render_template(rng: random.Random, template: str, kind: str | None) -> list[str]:
    """Render a template as [prefix, entity, suffix], resampling until cards pass card validation and negatives fail it."""
    while True:
        text = re.sub(
            r"\{(.*?)}", lambda match: rng.choice(match[1].split("|")), template
        )
        text = re.sub(
            r"#|<(\w+)>",
            lambda match: (
                _VALUE_GENERATORS[match[1]](rng)
                if match[1]
                else rng.choice(string.digits)
            ),
            text,
        )
        digits = extract_digits(text)
        if kind not in ("card", None) or (kind == "card") == (
            len(digits) >= 13 and luhn_sum(digits) % 10 == 0
        ):
            return re.split("[«»]", text)


def _generate_filler_text(rng: random.Random) -> str:
    words = [
        rng.choice([rng.choice(_COMMON_WORDS), _VALUE_GENERATORS["word"](rng)])
        for _ in range(rng.choice([0, 1, 2, 3, 4]))
    ]
    case_transforms = [str.lower] * 8 + [str.title, str.upper]
    separators = [" "] * 8 + [". ", ", "]
    return "".join(
        rng.choice(case_transforms)(word) + rng.choice(separators) for word in words
    )
