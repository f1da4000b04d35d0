"""Path extraction and signature redaction for signed snapshot file URLs."""

from snapflow.functions.rule import rule

_LAST_SEGMENT = r"\A[A-Za-z]+://[^/?#]+/(?:[^?#]*/)?([^/?#]++)(?:[?#]|\z)"

# The well-formed UTF-8 byte sequences of RFC 3629, percent-encoded.
_CONTINUATION_BYTE = r"%[89AB]\p{XDigit}"
_ESCAPED_CHARACTERS = (
    r"%[0-7]\p{XDigit}",
    rf"%(?:C[2-9A-F]|D\p{{XDigit}}){_CONTINUATION_BYTE}",
    rf"%E0%[AB]\p{{XDigit}}{_CONTINUATION_BYTE}",
    rf"%E[1-9A-CEF]{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    rf"%ED%[89]\p{{XDigit}}{_CONTINUATION_BYTE}",
    rf"%F0%[9AB]\p{{XDigit}}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    rf"%F[1-3]{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    rf"%F4%8\p{{XDigit}}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
)
_DECODABLE = rf"(?i)\A(?:[^%]++|{'|'.join(_ESCAPED_CHARACTERS)})*+\z"

# A signature extends from its parameter name to the next parameter, fragment, quote or whitespace.
_SIGNATURE = r"(?i)([?&]sig=)[^&#\x22\x27\s]*+"


@rule("STRING")
def link_file_name(link: str) -> str:
    """Return the last path segment of an absolute URL, percent-decoded if validly encoded, or null if there is none."""
    segment = f"regexp_extract({link}, r'{_LAST_SEGMENT}', 1)"
    return f"""CASE WHEN {segment} = '' THEN NULL
                    WHEN {segment} RLIKE r'{_DECODABLE}' THEN try_url_decode(replace({segment}, '+', '%2B'))
                    ELSE {segment} END"""


@rule("STRING")
def working_folder(file_name: str) -> str:
    """Return the directory for a file's working copy: the file name without its extension."""
    return rf"regexp_replace({file_name}, r'\.[^.]*+\z', '')"


@rule("STRING")
def working_path(file_name: str) -> str:
    """Return the path of a file's working copy, relative to its container."""
    return f"concat({working_folder.sql(file_name)}, '/', {file_name})"


@rule("STRING")
def link_parts(link: str) -> str:
    """Return a struct of the ``file_name``, ``folder`` and ``blob_path`` derived from a URL."""
    name = link_file_name.sql(link)
    return f"struct({name} AS file_name, {working_folder.sql(name)} AS folder, {working_path.sql(name)} AS blob_path)"


@rule("STRING")
def redact_signatures(text: str) -> str:
    """Replace every URL signature in the text with ``***``."""
    return f"regexp_replace({text}, r'{_SIGNATURE}', '$1***')"


@rule("STRING")
def count_signatures(text: str) -> str:
    """Count the signatures that :func:`redact_signatures` would redact."""
    return f"regexp_count({text}, r'{_SIGNATURE}')"
