"""Candidate patterns and feature extraction for secret scanning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, regexp_replace

from tillhouse.llm.columns import count_matches, or_empty, share

# Documented prefixes of well-known key formats.
VENDOR_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "gh[pousr]_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "[rs]k_live_",
    "sk-",
    "xox[abprs]-",
    "-----BEGIN",
)
# Context keywords that indicate whether a value is a credential or is public.
SECRET_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passw(?:or)?d",
    "pwd",
    "secret",
    "token",
)
PUBLIC_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "md5",
    "name",
    "public",
    "revision",
    r"sha\d*",
    "uuid",
    "version",
)
# Words that are common in identifiers and placeholders but rare in random keys.
DICTIONARY = (
    "access",
    "account",
    "admin",
    "and",
    "api",
    "app",
    "auth",
    "base",
    "build",
    "cache",
    "change",
    "class",
    "client",
    "code",
    "config",
    "content",
    "create",
    "data",
    "default",
    "demo",
    "dummy",
    "enter",
    "env",
    "environ",
    "error",
    "event",
    "example",
    "factory",
    "fake",
    "field",
    "file",
    "for",
    "from",
    "get",
    "handler",
    "here",
    "http",
    "image",
    "index",
    "input",
    "insert",
    "item",
    "key",
    "list",
    "load",
    "local",
    "main",
    "manager",
    "message",
    "model",
    "name",
    "new",
    "none",
    "null",
    "number",
    "object",
    "page",
    "password",
    "path",
    "placeholder",
    "process",
    "project",
    "read",
    "redacted",
    "release",
    "replace",
    "report",
    "request",
    "response",
    "sample",
    "secret",
    "server",
    "service",
    "session",
    "set",
    "settings",
    "string",
    "system",
    "table",
    "test",
    "text",
    "the",
    "this",
    "time",
    "todo",
    "token",
    "type",
    "update",
    "user",
    "value",
    "version",
    "with",
    "your",
)

_KEY_CHAR = r"[\w+/-]"
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]++-----END [A-Z ]{1,32}-----"
)
_QUOTED_VALUE_PATTERN = r"""(?<=["'])(?<=[:=]\s{0,2}["'])[^\s"']{8,}+(?=["'])"""
_URL_PASSWORD_PATTERN = r"(?<=:)(?<=://[\w.-]{1,32}:)[^\s@/]{4,128}+(?=@)"
_ASSIGNED_VALUE_PATTERN = (
    r"""(?:(?<==)|(?<=[:=] ))(?=[A-Za-z_.-]*+\d)[^\s"'`,;&<>()]{8,}+"""
)
_KEY_LIKE_PATTERN = (
    rf"(?={_KEY_CHAR}{{16}})(?=[A-Za-z_+/-]*+\d|{'|'.join(VENDOR_PREFIXES)})"
    rf"{_KEY_CHAR}++(?:\.[\w-]{{10,}}+){{0,2}}={{0,2}}"
)
# Matches only the value and never starts mid-word. The boundary check is cheapest, so it runs first.
CANDIDATE_PATTERN = rf"(?<!{_KEY_CHAR})(?:{_PRIVATE_KEY_PATTERN}|{_QUOTED_VALUE_PATTERN}|{_URL_PASSWORD_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_KEY_LIKE_PATTERN})"


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature array from its value, surrounding text and file path."""
    value, before, after, path = map(or_empty, (value, before, after, path))
    length = F.length(value)
    class_transition_pattern = (
        r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
    )
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    unmatched_length = F.length(regexp_replace(value, f"(?i){dictionary_pattern}", ""))
    secret_pattern, public_pattern = (
        _build_keyword_pattern(words) for words in (SECRET_WORDS, PUBLIC_WORDS)
    )
    feature_cols = {
        "length": length,
        "transitions": share(count_matches(value, class_transition_pattern), length),
        "repeated characters": share(count_matches(value, r"(.)(?=\1)"), length),
        "digits": share(count_matches(value, r"\d"), length),
        "dictionary coverage": share(length - unmatched_length, length),
        "vendor prefix": value.rlike(f"^(?:{'|'.join(VENDOR_PREFIXES)})"),
        "sample path": path.rlike(
            _build_keyword_pattern(("doc", "example", "fixture", "readme", "test"))
        ),
        "settings path": path.rlike(
            _build_keyword_pattern(("conf", "config", "env", "ini", "setting"))
        ),
        "secret word before": before.rlike(
            rf"{secret_pattern}(?:[\W_]+[^\W_]+)?[\W_]*\z"
        ),
        "public word before": before.rlike(
            rf"{public_pattern}(?: is|[\W_]?[Kk]ey)?[\W_]*\z"
        ),
        "assigned": before.rlike(r"""[:=]\s*["']?\z"""),
        "host after": after.rlike(r"^@\w"),
    }
    return array(*[feature.cast("double") for feature in feature_cols.values()])


def _build_keyword_pattern(keywords: tuple[str, ...]) -> str:
    """Build a regex for any keyword or its plural, including in snake_case and camelCase names."""
    return rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:(?:api)?(?:{'|'.join(keywords)})s?)(?![a-z])"
