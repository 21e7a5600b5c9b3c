"""Synthetic labelled findings for training the secret scanner until reviewed data is available.

They follow the formats of credentials and common false positives. Every value is random or a
well-known placeholder; none is a real credential.
"""

import random
import string
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.frames import create_literal_df
from tillhouse.llm.secret_features import DICTIONARY

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_SECRET_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "access_token",
    "client_secret",
    "SECRET_KEY",
    "password",
    "DB_PASSWORD",
    "passwd",
    "aws_secret_access_key",
    "auth",
    "credentials",
)
_NON_SECRET_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "revision",
    "integrity",
    "name",
    "title",
    "order",
    "version",
    "class",
    "href",
    "note",
)
_ASSIGNMENT_TEMPLATES = (
    ('{} = "', '"'),
    ("{} = '", "'"),
    ('"{}": "', '",'),
    ("{}=", ""),
    ("{}: ", ""),
    ("{} = ", ""),
    ("the {} is ", ""),
)
_PLACEHOLDER_VALUES = (
    "x" * 24,
    "0" * 32,
    "X" * 40,
    "********",
    "<your-api-key>",
    "${API_TOKEN}",
    "changeme",
)
_PATHS = (
    None,
    "web",
    "forum",
    "src/client.py",
    "deploy/.env",
    "config/settings.yml",
    "docs/guide.md",
    "tests/fixtures.py",
)

Context = tuple[str, str]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings matching ``FINDING_SCHEMA``, deterministic for a given seed."""
    generator = _FindingGenerator(seed)
    return create_literal_df(
        spark, FINDING_SCHEMA, (generator.finding() for _ in range(count))
    )


class _FindingGenerator(random.Random):
    def finding(self) -> dict:
        scenarios: Sequence[tuple[Callable[[], str], Callable[[], Context], bool]] = (
            (self.vendor_key, self.any_context, True),
            (self.random_key, self.secret_context, True),
            (self.random_key, self.secret_context, True),
            (self.password, self.secret_context, True),
            (self.random_key, self.plain_context, False),
            (self.password, self.plain_context, False),
            (self.number, self.plain_context, False),
            (self.identifier, self.any_context, False),
            (self.dummy, self.secret_context, False),
        )
        make_value, make_context, is_secret = self.choice(scenarios)
        before, after = make_context()
        path = self.choice(_PATHS)
        # Short passwords in documentation or tests are examples, not secrets.
        is_example = make_value == self.password and (path or "").startswith(
            ("docs", "tests")
        )
        return {
            "value": make_value(),
            "before": f"{self.prose()} {before}",
            "after": f"{after} {self.prose()}",
            "path": path,
            "is_secret": is_secret and not is_example,
        }

    def text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def prose(self) -> str:
        return " ".join(
            self.text(string.ascii_lowercase, 2, 8) for _ in range(self.randint(0, 4))
        )

    def vendor_key(self) -> str:
        jwt = ".".join(self.text(_BASE62, 20, 60) for _ in range(3))
        pem_boundary = "-----{} PRIVATE KEY-----"
        keys = (
            "AKIA" + self.text(string.ascii_uppercase + string.digits, 16, 16),
            self.choice(("ghp_", "sk_live_", "xoxb-", "AIza"))
            + self.text(_BASE62, 24, 40),
            "eyJ" + jwt,
            "\n".join(
                [
                    pem_boundary.format("BEGIN"),
                    self.text(_BASE62, 200, 400),
                    pem_boundary.format("END"),
                ]
            ),
        )
        return self.choice(keys)

    def random_key(self) -> str:
        alphabet = self.choice(
            (_HEX, _HEX, _HEX.upper(), _BASE62, _BASE62 + "+/", None)
        )
        return (
            self.text(alphabet, 20, 64)
            if alphabet
            else str(uuid.UUID(bytes=self.randbytes(16)))
        )

    def password(self) -> str:
        return self.text(_BASE62 + "!#%^", 8, 15)

    def number(self) -> str:
        return self.text(string.digits, 8, 24)

    def identifier(self) -> str:
        words = self.sample(DICTIONARY, self.randint(2, 5)) + [
            self.text(string.digits, 0, 2)
        ]
        convert_case = self.choice((str.lower, str.upper, str.capitalize))
        return self.choice(("", "_", "-", "/", ".")).join(map(convert_case, words))

    def dummy(self) -> str:
        return (
            self.choice(_PLACEHOLDER_VALUES)
            if self.random() < 0.5
            else self.identifier()
        )

    def assigned_to(self, names: Sequence[str]) -> Context:
        before, after = self.choice(_ASSIGNMENT_TEMPLATES)
        return before.format(self.choice(names)), after

    def secret_context(self) -> Context:
        other_contexts = (
            ("Authorization: Bearer ", ""),
            ("postgres://app:", "@db.example/main"),
        )
        return (
            self.assigned_to(_SECRET_NAMES)
            if self.random() < 0.8
            else self.choice(other_contexts)
        )

    def plain_context(self) -> Context:
        other_contexts = (
            ("", ""),
            ("", ""),
            self.assigned_to(("token_id", "key checksum", "secret_name")),
        )
        return (
            self.assigned_to(_NON_SECRET_NAMES)
            if self.random() < 0.4
            else self.choice(other_contexts)
        )

    def any_context(self) -> Context:
        return self.choice((self.secret_context, self.plain_context))()
