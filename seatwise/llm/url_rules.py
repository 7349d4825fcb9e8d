"""Allow and block decisions for urls, carried over to other addresses of a page.

A rule names a host with its subdomains and the start of a path.  Urls without
a rule of their own follow the urls that lead to the same page by redirects,
canonical links or another spelling: these form connected components, and one
allowed address outweighs any number of blocked ones.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.components import connected_components
from seatwise.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The lower-case text between ``://`` and the path, query or fragment; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The text between the host and the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_address(url: Column) -> Column:
    """One spelling for the urls of a page.

    Drops the scheme, ``www.``, the fragment, campaign parameters and a final
    ``/`` or ``.html``.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_\w+|ref)=[^&]*", "")
    place = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"(/|\.html?)$", ""))
    return F.when(F.instr(url, "://") > 0, F.concat_ws("?", place, F.nullif(F.ltrim(query, F.lit("&")), F.lit(""))))


def decoded_references(text: Column) -> Column:
    """The text with its character references (``&amp;``, ``&#47;``, ``&#x2F;``) replaced."""
    named = F.create_map(*(F.lit(x) for name, code in {**name2codepoint, "apos": 39}.items() for x in (name, chr(code))))

    def decoded(part: Column) -> Column:
        name, rest = F.regexp_extract(part, r"^&(\w+);", 1), F.regexp_replace(part, r"^&#?\w+;", "")
        decimal, hexadecimal = F.regexp_extract(part, r"^&#(\d{1,7});", 1), F.regexp_extract(part, r"^&#[xX]([0-9a-fA-F]{1,6});", 1)
        code = F.when(decimal != "", F.conv(decimal, 10, 16)).when(hexadecimal != "", hexadecimal)
        valid = F.conv(code, 16, 10).cast("long")
        valid = valid.between(1, 0xD7FF) | valid.between(0xE000, 0x10FFFF)
        return (F.when(valid, F.concat(F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"), rest))
                .when(F.map_contains_key(named, name), F.concat(named[name], rest)).otherwise(part))

    return F.when(F.instr(text, "&") > 0, F.array_join(F.transform(F.split(text, "(?=&)"), decoded), "")).otherwise(text)


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"),
                        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when(F.instr(path, "/.") > 0, F.array_join(taken, "/")).otherwise(path)


def resolved_url(url: Column, target: Column) -> Column:
    """The address that a link on the page ``url`` leads to; null for links to no page, such as ``mailto:``."""
    root, path = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), url_path(url)
    place, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(path, r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (target == ""), None)
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(F.startswith(target, F.lit("/")), F.concat(root, _without_dots(place), rest))
            .when(F.startswith(target, F.lit("#")), url)
            .when(place == "", F.concat(root, path, rest))
            .otherwise(F.concat(root, _without_dots(F.concat(folder, place)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of every canonical link and redirect in the pages' html.

    Relative targets are resolved against the page's url.  What comments,
    scripts and the like hold is no link.
    """
    unread = r"<!--.*?(?:-->|\z)|<(script|style|title|textarea|template)\b.*?(?:</\1|\z)"
    links = r"""<link\b[^>]*[\s"'/]rel\s*=\s*["']?canonical\b[^>]*>|<meta\b[^>]*[\s"'/]http-equiv\s*=\s*["']?refresh\b[^>]*>"""
    tags = F.filter(F.regexp_extract_all("html", F.lit(f"(?is){unread}|{links}"), F.lit(0)), lambda tag: tag.rlike("(?i)^<(link|meta)"))
    target = F.regexp_extract("tag", r"""(?is)^<(?:link\b.*?[\s"'/]href|meta\b.*?[\s"';,]url)\s*=\s*["']?([^"'\s>]+)""", 1)
    found = (pages.where(F.col("html").rlike("(?i)canonical|http-equiv") & (F.instr("url", "://") > 0)).select("url", F.explode(tags).alias("tag"))
             .select("url", decoded_references(target).alias("target")))
    return found.select("url", resolved_url(F.col("url"), F.col("target")).alias("target")).where("target is not null")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``rule`` and ``action`` of the longest rule that fits each distinct url with a host.

    A rule is looked up under each of the host's suffixes, so many rules cost
    one join.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = urls.select("url", "host", "path").withColumn("rule_host", F.explode(suffixes))
    cut = F.instr("rule", "/")
    known = rules.select("rule", "action", F.expr("left(rule, instr(rule, '/') - 1)").alias("rule_host"), F.col("rule").substr(cut, F.length("rule")).alias("rule_path"))
    fits = places.join(known, "rule_host").where(F.startswith("path", F.col("rule_path")))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "action"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.action")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``rules`` has ``rule``, a host followed by the start of a path such as
    ``example.com/de/``, and ``action``.  The longest fitting rule decides; two
    actions of one rule are resolved to block.  Without a rule the page takes
    the verdict of its other addresses: allow if a rule allows any of them,
    else block if a rule blocks any, else allow.  Null urls and urls without
    ``://`` have an empty host and path and are allowed.
    """
    urls = (pages.select("url").where(F.instr("url", "://") > 0).distinct()
            .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), page_address(F.col("url")).alias("address")))
    judged = materialize(urls.join(matching_rules(urls, rules), "url", "left"), spark, "url-rules")

    found = materialize(page_links(pages), spark, "page-links")
    links = found.select(page_address(F.col("url")).alias("a"), page_address(F.col("target")).alias("b"))
    # Targets that are not pages themselves can still carry a rule.
    targets = found.select(F.col("target").alias("url")).distinct()
    targets = targets.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), page_address(F.col("url")).alias("address"))
    linked = targets.join(matching_rules(targets, rules), "url").select("address", "action")
    same = connected_components(spark, links)
    group = F.coalesce("component", "address")
    decided = (judged.where("action is not null").select("address", "action").union(linked)
               .join(same, F.col("address") == F.col("node"), "left").groupBy(group.alias("group"))
               .agg(F.min("action").alias("inherited")))  # allow sorts before block
    verdicts = (judged.join(same, F.col("address") == F.col("node"), "left").withColumn("group", group).join(decided, "group", "left")
                .select("url", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict")))
    return (pages.select("page_id", "url").join(verdicts, "url", "left")
            .select("page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict")))
