"""Text, HTML and URL column expressions.

Every function here returns a ``Column`` made of JVM-side built-ins
(``regexp_*``, higher-order array functions), so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex fragments.  (?U) makes \s match every Unicode white-space
# character (no-break space included), which Spark's own trim() does not.
_LEADING_OR_TRAILING_SPACE = r"(?U)^\s+|\s+\z"
_ONLY_SPACE = r"(?U)^\s*\z"
# Headline "title, company": split at the last comma that is followed by at
# least one character and no further comma.
_TITLE_COMPANY = r"(?s)^(.*),([^,]+)\z"
# Location span of a feed summary snippet: the exact class attribute, any
# other attributes, and text content without child tags.
_LOCATION_SPAN = r'<span\s[^>]*?class="jix_robotjob--area"[^>]*>([^<]+)</span>'
# Host of a URL: after the first lower-case http:// or https://, up to '/'.
_URL_HOST = r"https?://([^/]+)"
# A tag is '<', one or more characters other than '>', then '>'.
_TAG = r"<[^>]+>"
_SPACE_RUN = r"[ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, ...)."""
    return F.regexp_replace(_col(c), _LEADING_OR_TRAILING_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True when the string is empty or only white space; NULL stays NULL."""
    return _col(c).rlike(_ONLY_SPACE)


def collapse_space(c: Column | str) -> Column:
    """Collapse Unicode white-space runs to one space and trim the ends."""
    return unicode_trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def title_part(headline: Column | str) -> Column:
    """Title of a "title, company" headline; the whole headline if no company."""
    h = _col(headline)
    return F.when(h.rlike(_TITLE_COMPANY), F.regexp_extract(h, _TITLE_COMPANY, 1)).otherwise(h)


def company_part(headline: Column | str) -> Column:
    """Trimmed company after the last comma, or NULL when there is none.

    Only white space after the comma gives ''.
    """
    h = _col(headline)
    return F.when(h.rlike(_TITLE_COMPANY), unicode_trim(F.regexp_extract(h, _TITLE_COMPANY, 2)))


def html_location(html: Column | str) -> Column:
    """Text of the first plain ``jix_robotjob--area`` span, else NULL."""
    h = _col(html)
    return F.when(h.rlike(_LOCATION_SPAN), F.regexp_extract(h, _LOCATION_SPAN, 1))


def html_to_text(full_html: Column | str, short_html: Column | str) -> Column:
    """Naive tag stripping of the full description (short one as fallback).

    Each tag becomes one space, white-space runs collapse to one space and
    the ends are trimmed.  Entities and script text are kept on purpose: the
    warehouse's text is the crawler's text minus markup.
    """
    src = F.coalesce(_col(full_html), _col(short_html))
    no_tags = F.regexp_replace(src, _TAG, " ")
    return unicode_trim(F.regexp_replace(no_tags, _SPACE_RUN, " "))


def url_host(url: Column | str) -> Column:
    """Host (with port, user info or a query before any '/') of a URL, else NULL."""
    u = _col(url)
    return F.nullif(F.regexp_extract(u, _URL_HOST, 1), F.lit(""))


def link_hosts(options: Column | str) -> Column:
    """Distinct lower-cased hosts of an apply-options array, in first-seen order.

    NULL links and links without a host are dropped; a NULL or empty array
    gives ``[]``.
    """
    hosts = F.transform(
        F.filter(_col(options), lambda o: o["link"].isNotNull()),
        lambda o: F.lower(url_host(o["link"])),
    )
    return F.coalesce(F.array_distinct(F.filter(hosts, lambda h: h.isNotNull())), F.array().cast("array<string>"))


def first_link(options: Column | str) -> Column:
    """First non-NULL link of an apply-options array, else NULL."""
    links = F.filter(F.transform(_col(options), lambda o: o["link"]), lambda x: x.isNotNull())
    return F.try_element_at(links, F.lit(1))


def host_array(url: Column | str) -> Column:
    """``[lower(host)]`` of a single URL, or ``[]`` when it has no host."""
    host = F.lower(url_host(url))
    return F.when(host.isNull(), F.array().cast("array<string>")).otherwise(F.array(host))


def remote_flag(title: Column | str, location: Column | str, description: Column | str) -> Column:
    """Remote-friendly test on lower-cased text; never NULL.

    Substring tests on purpose: "not remote" counts as remote.
    """
    t, loc, d = _col(title), _col(location), _col(description)
    tests = [(t, "remote"), (loc, "remote"), (d, "remote")] + [
        (field, phrase)
        for phrase in ("mulighed for hjemmearbejde", "work from home")
        for field in (loc, d)
    ]
    flag = F.lit(False)
    for field, phrase in tests:
        flag = flag | F.coalesce(field.contains(phrase), F.lit(False))
    return flag


def words(text: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits, in order, repeats kept."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0)
