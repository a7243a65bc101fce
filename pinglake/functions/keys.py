"""Expressions for landing zone object keys (``<agency>/<date>/<feed>.zip``) and access log principals."""

ARCHIVE_SUFFIX = ".zip"
MANIFEST_SUFFIX = ".manifest.json"
STAGING_FOLDER = "staging"

# Replacements that convert url_encode's form encoding to URL path encoding.
_FORM_TO_PATH = (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/"))


def is_archive(key: str) -> str:
    """Check whether the key has the feed archive suffix (case-sensitive)."""
    return f"endswith({key}, '{ARCHIVE_SUFFIX}')"


def is_manifest(key: str) -> str:
    """Check whether the key has the manifest suffix (case-sensitive)."""
    return f"endswith({key}, '{MANIFEST_SUFFIX}')"


def extract_agency(key: str) -> str:
    """Extract the agency from the key's first path segment."""
    return f"substring_index({key}, '/', 1)"


def _stem(key: str) -> str:
    return f"IF({is_archive(key)}, left({key}, length({key}) - {len(ARCHIVE_SUFFIX)}), {key})"


def manifest_key_for(key: str) -> str:
    """Return the expected manifest key for an archive."""
    return f"concat({_stem(key)}, '{MANIFEST_SUFFIX}')"


def staging_prefix(key: str) -> str:
    """Return the prefix that an archive's members are extracted to."""
    return f"concat('{STAGING_FOLDER}/', {_stem(key)}, '/')"


def copy_source(bucket: str, key: str) -> str:
    """Build the source of an object store copy request from the bucket and the percent-encoded key."""
    encoded = f"url_encode({key})"
    for form_token, path_token in _FORM_TO_PATH:
        encoded = f"replace({encoded}, '{form_token}', '{path_token}')"
    return f"concat({bucket}, '/', {encoded})"


def normalize_principal_arn(principal: str) -> str:
    """The role ``arn:P:iam::A:role/R`` for a session ``arn:P:sts::A:assumed-role/R/S``; other callers unchanged.

    This runs on every logged call, and cutting the text is several times cheaper than a regular expression.
    """
    arn_prefix = f"substring_index({principal}, ':', 2)"
    account = f"substring_index(substring_index({principal}, ':', 5), ':', -1)"
    role = f"substring_index(substring_index({principal}, '/', 2), '/', -1)"
    session_prefix = (
        f"concat({arn_prefix}, ':sts::', {account}, ':assumed-role/', {role}, '/')"
    )
    is_session = (
        f"startswith({principal}, {session_prefix}) AND startswith({principal}, 'arn:')"
    )
    return f"IF({is_session}, concat({arn_prefix}, ':iam::', {account}, ':role/', {role}), {principal})"
