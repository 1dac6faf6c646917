"""Made-up credentials and ordinary strings, to learn what tells them apart.

No value here was ever issued to anyone: all are drawn at random in the
formats that services publish for their keys and tokens.
"""

from __future__ import annotations

import random
import string

ORDINARY = "ordinary"

UPPER, LOWER, DIGITS = string.ascii_uppercase, string.ascii_lowercase, string.digits
ALNUM, HEX, HEX_UPPER = UPPER + LOWER + DIGITS, "0123456789abcdef", "0123456789ABCDEF"
URL_SAFE = ALNUM + "_-"

#: Each published format as fixed texts and, in between, an alphabet with a length.
FORMATS = {
    "aws_temporary_id": ["ASIA", (UPPER + "234567", 16)],
    "aws_secret": [(ALNUM + "+/", 40)],
    "github": ["ghp_", (ALNUM, 36)],
    "github_app": ["ghs_", (ALNUM, 36)],
    "github_oauth": ["gho_", (ALNUM, 36)],
    "gitlab": ["glpat-", (URL_SAFE, 20)],
    "slack": ["xoxb-", (DIGITS, 12), "-", (DIGITS, 12), "-", (ALNUM, 24)],
    "stripe": ["sk_live_", (ALNUM, 24)],
    "google": ["AIza", (URL_SAFE, 35)],
    "npm": ["npm_", (ALNUM, 36)],
    "sendgrid": ["SG.", (URL_SAFE, 22), ".", (URL_SAFE, 43)],
    "json_web_token": ["eyJ", (URL_SAFE, 33), ".eyJ", (URL_SAFE, 60), ".", (URL_SAFE, 43)],
    "upper_hex": [(HEX_UPPER, 40)],
}

#: Parts of syllables of made-up words.
ONSETS = "b c d f g h j k l m n p qu r s t v w x y z ch cl dr fr gr pl pr sch sp st str th tr wh".split() + [""] * 4
VOWELS = "a a e e e i i o o u y ai au ea ei ie io ou".split()
CODAS = "n r s t l m d x ck ct ght ll mp nd ng nt rd rt ss st tt".split() + [""] * 20


def _ordinary(rng: random.Random) -> str:
    """A word, name, path, number, date or rule of 16 characters or more."""
    word = lambda: "".join(rng.choice(ONSETS) + rng.choice(VOWELS) + rng.choice(CODAS) for _ in range(rng.randint(1, 4)))
    words = [word() for _ in range(12)]
    year = f"{rng.randint(1980, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    number = str(rng.randrange(10 ** rng.randint(1, 5)))
    kind = rng.randrange(14)
    if kind < 4:
        text = "".join(words[:rng.randint(6, 9)])
        return text if kind < 2 else text.capitalize() if kind == 2 else text.upper()
    if kind == 4:
        return "".join(rng.choice([w.capitalize(), w.capitalize(), w.upper()]) for w in words[:rng.randint(5, 8)])
    if kind < 9:
        parts = words[:rng.randint(5, 8)]
        parts.insert(rng.randint(1, 5), rng.choice([number, "", words[0] + number]))
        text = rng.choice("_-./") if kind < 8 else ""
        return text.join(parts) if kind < 7 else text.join(parts).upper() if kind == 7 else "/".join(
            ["", *parts[:4], f"{parts[4]}-{number}.{parts[5]}"])
    if kind == 9:
        return f"{words[0]}{words[1]}{number}.{words[2]}{words[3]}.{rng.choice(['com', 'org', 'net', 'de', 'fr', 'es'])}"
    if kind == 10:
        return rng.choice("-_=./+") * rng.randint(16, 80)
    if kind == 11:
        return "".join(rng.choice(DIGITS) for _ in range(rng.randint(16, 24)))
    parts = ["".join(rng.choice(HEX) for _ in range(n)) for n in (8, 4, 4, 4, 12)]
    return f"{words[0]}-{year}-{words[1]}{number}.log" if kind == 12 else "-".join(parts)


def labelled_credentials(each: int = 100, seed: int = 1) -> list[tuple[str, str]]:
    """``each`` made-up examples of every format, and ten times as many ordinary strings, as label and value."""
    rng = random.Random(seed)
    drawn = [(name, "".join(p if isinstance(p, str) else "".join(rng.choices(p[0], k=p[1])) for p in parts))
             for name, parts in FORMATS.items() for _ in range(each)]
    return drawn + [(ORDINARY, _ordinary(rng)) for _ in range(10 * each)]
