"""Column expressions for parsing URLs and HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_BOILERPLATE_PATTERN = r"(?is)<(?:(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""

# HTML entities produced by escaping plain text. "&amp;" must come last to avoid double unescaping.
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&"}


def extract_url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text after the first ``://``, up to ``/``, ``?`` or ``#``.
    """
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    return F.coalesce(host, F.lit(""))


def extract_url_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract page text, stripping tags, comments, scripts, styles, navigation and footers."""
    text = F.regexp_replace(html, _BOILERPLATE_PATTERN, " ")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def extract_html_language(html: Column) -> Column:
    """Extract the ``html`` tag's language code without its region, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))
