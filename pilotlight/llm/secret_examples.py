"""Synthetic training data to bootstrap secret scanning until reviewed findings are available.

Real credentials cannot be shipped, so every value is randomly generated in the format of a
credential or a harmless lookalike. None of them is a working credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotlight.functions.constants import array_literal
from pilotlight.llm.secret_scan import DICTIONARY

_FINDING_SCHEMA = (
    "struct<value string, before string, after string, path string, is_secret boolean>"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

_SECRET_NAMES = """
    token api_key apikey secret client_secret access_token auth_token password passwd db_password
    secret_access_key private_key credentials key
""".split()
_HARMLESS_NAMES = """
    commit checksum sha256 sha1 md5 digest hash uuid etag version request_id trace_id public_key
    id name build image revision
""".split()
_PATHS = ("", "web", "news", "forum/thread", "src/app.py", "lib/client.js", "notes.txt")
_SETTINGS_PATHS = (".env", "config/production.yml", "settings.py", "deploy/run.sh")
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "README.md",
    "package-lock.json",
)
_ASSIGNMENTS = (
    ('{} = "', '"'),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} = '", "'"),
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate findings (40% secrets) for :func:`~pilotlight.llm.secret_scan.fit_secret_model`."""
    rng = random.Random(seed)
    findings = [_generate_finding(rng, is_secret=i % 5 < 2) for i in range(count)]
    findings_array = array_literal(findings, f"array<{_FINDING_SCHEMA}>")
    return spark.range(1, numPartitions=1).select(F.inline(findings_array))


def _generate_finding(rng: random.Random, is_secret: bool) -> dict:
    before, value, after = (
        _generate_secret(rng) if is_secret else _generate_non_secret(rng)
    )
    text_fields = {"before": f"{_random_prose(rng)} {before}"[-40:], "value": value}
    text_fields["after"] = f"{after} {_random_prose(rng)}"[:40]
    if rng.random() < 0.1 and (before or not is_secret):
        text_fields = {name: text.upper() for name, text in text_fields.items()}
    label_specific_paths = _SETTINGS_PATHS if is_secret else _SAMPLE_PATHS
    path = rng.choice(
        _PATHS * 2 + _SETTINGS_PATHS + _SAMPLE_PATHS + label_specific_paths
    )
    return text_fields | {"path": path, "is_secret": is_secret}


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    name = rng.choice(_SECRET_NAMES)
    return rng.choice(
        [
            _format_assignment(rng, name, _random_token(rng)),
            _format_assignment(rng, name, _random_token(rng)),
            _format_assignment(rng, name, _random_password(rng)),
            _format_assignment(rng, name, _random_provider_key(rng)),
            ("", _random_provider_key(rng), ""),
            (
                rng.choice(["Authorization: Bearer ", f"my {name} is "]),
                _random_token(rng),
                "",
            ),
            (
                f"postgres://{_random_word(rng)}:",
                _random_password(rng),
                f"@{_random_word(rng)}.example/main",
            ),
        ]
    )


def _generate_non_secret(rng: random.Random) -> tuple[str, str, str]:
    harmless_name = rng.choice(_HARMLESS_NAMES)
    any_name = rng.choice(_SECRET_NAMES + _HARMLESS_NAMES)
    return rng.choice(
        [
            _format_assignment(rng, harmless_name, _random_token(rng)),
            (f"{harmless_name} ", _random_token(rng), ""),
            ("", _random_string(rng, _HEX, 32, 40, 64), ""),
            _format_assignment(rng, any_name, _random_placeholder(rng)),
            _format_assignment(rng, any_name, _random_identifier(rng)),
            _format_assignment(
                rng, rng.choice([harmless_name, _random_word(rng)]), _random_number(rng)
            ),
            (rng.choice(["", "", f"{any_name} "]), _random_identifier(rng), ""),
            (rng.choice(["", "", f"{any_name} "]), _random_number(rng), ""),
            (rng.choice(["", "", f"{any_name} "]), _random_compound_word(rng), ""),
        ]
    )


def _format_assignment(
    rng: random.Random, name: str, value: str
) -> tuple[str, str, str]:
    before, after = rng.choice(_ASSIGNMENTS)
    return before.format(rng.choice([name, name.upper()])), value, after


def _random_token(rng: random.Random) -> str:
    """Generate a token that can only be classified as secret or harmless from its context."""
    return rng.choice(
        [
            _random_string(rng, _HEX, 24, 32, 40, 64),
            _random_string(rng, _HEX, 24, 32, 40, 64),
            _random_string(rng, _BASE62, 20, 24, 32, 48),
            _random_string(rng, _BASE64, 40, 43) + rng.choice(["", "="]),
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    )


def _random_provider_key(rng: random.Random) -> str:
    """Generate a key whose format identifies it as a secret regardless of context."""
    prefix = rng.choice(["ghp_", "glpat-", "sk-", "sk_live_", "AIza"])
    body = "\n".join(_random_string(rng, _BASE64, 64) for _ in range(rng.randint(1, 6)))
    return rng.choice(
        [
            prefix + _random_string(rng, _BASE62, 20, 24, 35, 36, 48),
            "AKIA" + _random_string(rng, string.ascii_uppercase + string.digits, 16),
            f"xoxb-{_random_string(rng, string.digits, 12)}-{_random_string(rng, _BASE62, 24)}",
            "eyJ"
            + ".".join(
                _random_string(rng, _BASE62 + "_-", 33, 43, 90) for _ in range(3)
            ),
            f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----",
        ]
    )


def _random_password(rng: random.Random) -> str:
    memorable = (
        _random_word(rng).title()
        + _random_string(rng, string.digits, 2, 4)
        + _random_string(rng, "!#$%*", 0, 1)
    )
    return rng.choice([memorable, _random_string(rng, _BASE62 + "!#$%*", 10, 12, 16)])


def _random_placeholder(rng: random.Random) -> str:
    name = rng.choice(_SECRET_NAMES)
    filler = rng.choice("x*0X") * rng.randint(16, 40)
    placeholders = [
        f"your_{name}_here",
        f"${{{name.upper()}}}",
        f"replace-with-{name}",
        f"example-{name}",
    ]
    return rng.choice([*placeholders, filler, f"sk-{filler}"])


def _random_identifier(rng: random.Random) -> str:
    parts = [
        rng.choice([*rng.sample(DICTIONARY, 2), _random_word(rng)])
        for _ in range(rng.randint(3, 5))
    ]
    separator = rng.choice(["", "_", "-", "/", "."])
    return separator.join(parts if separator else map(str.title, parts)) + rng.choice(
        ["", "", "2", "_v1"]
    )


def _random_number(rng: random.Random) -> str:
    groups = [
        _random_string(rng, string.digits, 2, 4, 4, 5) for _ in range(rng.randint(3, 5))
    ]
    return rng.choice(
        [
            _random_string(rng, string.digits, 16, 19, 22),
            "-".join(groups),
            ".".join(groups),
        ]
    )


def _random_compound_word(rng: random.Random) -> str:
    return rng.choice(["", "-"]).join(_random_word(rng) for _ in range(3)).upper()


def _random_prose(rng: random.Random) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randint(0, 5)))


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 3))
    onsets = (_random_string(rng, "bcdfghlmnprst", 1, 1, 2, 3) for _ in syllables)
    return "".join(onset + rng.choice("aeiou") for onset in onsets)


def _random_string(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))
