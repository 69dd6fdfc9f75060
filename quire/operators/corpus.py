"""Document structure: blocks, spans, sections, references and plain text.

Every operator here works on one note's text at a time with built-in string,
regex and array expressions, so a corpus is processed in narrow stages with
no shuffle: structure that depends on earlier lines (bullet nesting, section
bounds, running context) is resolved inside the note's own arrays rather than
with windows or self joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import (drop_cr, nstruct, rstrip, splitlines, strip,
                                  strip_frontmatter)

# --------------------------------------------------------------------------- blocks

HEADING = r"^(#{1,3})(?U)\s+(.+)$"
NUMBERED = r"^(?U)(\s*)(\d+)\.\s+(.+)$"
BULLET = r"^(?U)(\s*)-\s+(.+)$"


def _bullet_tree(items: Column) -> Column:
    """Resolve bullet nesting within runs of consecutive bullet lines.

    ``items`` is array<struct<line_no,type,indent>> in line order (blank lines
    included as type ``blank``). A fold keeps the stack of open bullets, whose
    indents strictly increase: a bullet pops every entry with indent >= its own,
    its parent is the new top, and the stack left is its ancestor chain. Any
    other line empties the stack. Returns one entry per line, aligned with
    ``items``: array<struct<line_no,parent,depth,root,path>> (null tree fields
    for lines that are not bullets).
    """
    empty_stack = F.array().cast("array<struct<indent:int,line_no:int>>")
    out0 = F.array().cast("array<struct<line_no:int,parent:int,depth:int,root:int,path:string>>")
    init = nstruct(stack=empty_stack, out=out0)
    null_i = F.lit(None).cast("int")

    def step(acc, e):
        is_b = e["type"] == "bullet"
        kept = F.filter(acc["stack"], lambda s: s["indent"] < e["indent"])
        chain = F.transform(kept, lambda s: s["line_no"])
        rec = F.when(is_b, nstruct(
            line_no=e["line_no"], parent=F.try_element_at(chain, F.lit(-1)), depth=F.size(chain).cast("int"),
            root=F.coalesce(F.try_element_at(chain, F.lit(1)), e["line_no"]),
            path=F.array_join(F.concat(F.transform(chain, lambda x: x.cast("string")),
                                       F.array(e["line_no"].cast("string"))), "/"))).otherwise(
            nstruct(line_no=e["line_no"], parent=null_i, depth=null_i, root=null_i,
                    path=F.lit(None).cast("string")))
        new_stack = F.when(is_b, F.concat(kept, F.array(nstruct(indent=e["indent"], line_no=e["line_no"])))) \
            .otherwise(empty_stack)
        return nstruct(stack=new_stack, out=F.concat(acc["out"], F.array(rec)))

    return F.aggregate(items, init, step, lambda acc: acc["out"])


def _block_rows(text: Column) -> Column:
    """Typed blocks of one program note as array<struct<...>> in line order."""
    body = strip_frontmatter(drop_cr(text))
    ls = splitlines(body)

    def typed(l, i):
        line = rstrip(l)
        is_h = line.rlike(HEADING)
        is_n = line.rlike(NUMBERED)
        is_b = line.rlike(BULLET)
        typ = (F.when(strip(line) == "", "blank")
               .when(is_h, F.concat(F.lit("heading_"), F.length(F.regexp_extract(line, HEADING, 1)).cast("string")))
               .when(is_n, "numbered").when(is_b, "bullet").otherwise("paragraph"))
        txt = (F.when(is_h, strip(F.regexp_extract(line, HEADING, 2)))
               .when(is_n, strip(F.regexp_extract(line, NUMBERED, 3)))
               .when(is_b, strip(F.regexp_extract(line, BULLET, 2)))
               .otherwise(strip(line)))
        indent = F.when(typ == "bullet", F.length(F.regexp_extract(line, BULLET, 1))).otherwise(0).cast("int")
        url = F.when((typ == "paragraph") & txt.startswith("Video URL:"),
                     F.nullif(F.regexp_extract(txt, r"https://\S+", 0), F.lit("")))
        return nstruct(line_no=(i + 1).cast("int"), type=typ, text=txt, url=url, indent=indent)

    return F.transform(ls, typed)


def _blocks_with_tree(notes: DataFrame) -> DataFrame:
    """One row per note: ``b`` = array of (block, tree) pairs in line order."""
    tree = _bullet_tree(F.transform("blocks", lambda b: nstruct(line_no=b["line_no"], type=b["type"],
                                                                 indent=b["indent"])))
    return (notes.filter(F.col("text").isNotNull())
            .select("note_id", _block_rows(F.col("text")).alias("blocks"))
            .select("note_id", F.arrays_zip(F.col("blocks").alias("blk"), tree.alias("tr")).alias("b")))


def document_blocks(notes: DataFrame) -> DataFrame:
    """Program-day notes as typed blocks with bullet nesting (parent_line)."""
    return (_blocks_with_tree(notes).select("note_id", F.explode("b").alias("x"))
            .filter(F.col("x.blk.type") != "blank")
            .select("note_id", F.col("x.blk.line_no").alias("line_no"), F.col("x.blk.type").alias("type"),
                    F.col("x.blk.text").alias("text"), F.col("x.blk.url").alias("url"),
                    F.col("x.tr.parent").cast("int").alias("parent_line")))


def block_tree_depth(notes: DataFrame) -> DataFrame:
    """Each bullet's root bullet, depth and root-to-bullet path of line numbers."""
    return (_blocks_with_tree(notes).select("note_id", F.explode("b").alias("x"))
            .filter(F.col("x.blk.type") == "bullet")
            .select("note_id", F.col("x.tr.line_no").alias("line_no"), F.col("x.tr.root").cast("int").alias("root_line"),
                    F.col("x.tr.depth").cast("int").alias("depth"), F.col("x.tr.path").alias("path")))


def _nested_payloads(blocks: Column) -> Column:
    """The top-level blocks of a note, each as JSON with the bullets below it as ``children``.

    ``blocks`` holds (blk, tr) pairs in line order. They are folded from the last line up: when a bullet's turn comes,
    all its children are complete, and it takes them from those that wait for a parent.
    """
    waiting = F.array().cast("array<struct<parent:int,json:string>>")
    done = F.array().cast("array<struct<line_no:int,json:string>>")

    def step(acc, x):
        line = x["blk"]["line_no"]
        own = F.transform(F.filter(acc["waiting"], lambda w: w["parent"] == line), lambda w: w["json"])
        alone = F.to_json(nstruct(type=x["blk"]["type"], text=x["blk"]["text"], url=x["blk"]["url"]))
        whole = F.when(F.size(own) == 0, alone).otherwise(
            F.concat(F.substr(alone, F.lit(1), F.length(alone) - 1), F.lit(',"children":['), F.array_join(own, ","), F.lit("]}")))
        top = x["tr"]["parent"].isNull()
        others = F.filter(acc["waiting"], lambda w: w["parent"] != line)
        return nstruct(waiting=F.when(top, others).otherwise(F.concat(F.array(nstruct(parent=x["tr"]["parent"], json=whole)), others)),
                       done=F.when(top, F.concat(F.array(nstruct(line_no=line, json=whole)), acc["done"])).otherwise(acc["done"]))

    return F.aggregate(F.reverse(blocks), nstruct(waiting=waiting, done=done), step, lambda acc: acc["done"])


def publish_batches(notes: DataFrame, size: int = 100) -> DataFrame:
    """Top-level blocks of each note in ordered batches of ``size``, as an outbox.

    Nested bullets travel within their parent, so every block is in exactly one
    payload. Batches are cut inside each note's block array.
    """
    top = _nested_payloads(F.filter("b", lambda x: x["blk"]["type"] != "blank"))
    tc = F.col("top")
    n_batches = F.ceil(F.size(tc) / F.lit(size)).cast("int")
    batches = F.transform(F.sequence(F.lit(0), n_batches - 1), lambda k: F.slice(tc, k * size + 1, size))
    return (_blocks_with_tree(notes).select("note_id", top.alias("top"))
            .select("note_id", F.when(n_batches > 0, batches).otherwise(F.array()).alias("batches"))
            .select("note_id", F.posexplode("batches").alias("k", "bl"))
            .select("note_id", (F.col("k") + 1).cast("int").alias("batch_no"),
                    F.size("bl").cast("int").alias("n_blocks"),
                    F.col("bl")[0]["line_no"].cast("int").alias("first_line"),
                    F.element_at("bl", -1)["line_no"].cast("int").alias("last_line"),
                    F.concat(F.lit("["), F.array_join(F.transform("bl", lambda b: b["json"]), ","), F.lit("]")).alias("payload")))


def replace_batches(outbox: DataFrame, batches: DataFrame) -> DataFrame:
    """The next outbox: every republished note's old batches replaced by its new ones."""
    keep = outbox.join(batches.select("note_id").distinct(), "note_id", "left_anti")
    return keep.unionByName(batches)


# --------------------------------------------------------------------------- spans

SPAN = r"\*\*(.+?)\*\*|\*(.+?)\*|([^*]+)"


def _spans(content: Column) -> Column:
    bold = F.regexp_extract_all(content, F.lit(SPAN), 1)
    ital = F.regexp_extract_all(content, F.lit(SPAN), 2)
    plain = F.regexp_extract_all(content, F.lit(SPAN), 3)
    z = F.arrays_zip(bold.alias("b"), ital.alias("i"), plain.alias("p"))
    segs = F.filter(F.transform(z, lambda s: F.when(s["b"] != "", nstruct(text=s["b"], bold=F.lit(True), italic=F.lit(False)))
                                .when(s["i"] != "", nstruct(text=s["i"], bold=F.lit(False), italic=F.lit(True)))
                                .when(s["p"] != "", nstruct(text=s["p"], bold=F.lit(False), italic=F.lit(False)))),
                    lambda s: s.isNotNull())
    whole = F.array(nstruct(text=content, bold=F.lit(False), italic=F.lit(False)))
    chosen = F.when(F.size(segs) > 0, segs).otherwise(whole)
    return F.transform(chosen, lambda s: nstruct(text=F.regexp_replace(s["text"], "—", "-"),
                                                 bold=s["bold"], italic=s["italic"]))


def span_table(notes: DataFrame) -> DataFrame:
    """Transcript notes as flat blocks split into bold, italic and plain spans.

    The first ``# `` line is dropped; headings lose their marks; ``-`` and
    ``*`` bullets lose theirs; other lines are paragraphs.
    """
    body = strip_frontmatter(drop_cr(F.col("text")))
    ls = F.transform(splitlines(body), lambda l, i: nstruct(line_no=(i + 1).cast("int"), raw=rstrip(l)))
    ne = F.filter(ls, lambda x: x["raw"] != "")
    first_h1 = F.array_min(F.transform(F.filter(ne, lambda x: x["raw"].startswith("# ")), lambda x: x["line_no"]))
    df = notes.filter(F.col("text").isNotNull()).select("note_id", first_h1.alias("h1"), F.explode(ne).alias("x"))
    raw = F.col("x.raw")
    bullet = r"^(?U)\s*[-*]\s+"
    typ = (F.when(raw.startswith("### "), "heading_3").when(raw.startswith("## "), "heading_2")
           .when(raw.startswith("# "), "heading_1").when(raw.rlike(bullet), "bullet").otherwise("paragraph"))
    content = (F.when(raw.startswith("### "), F.substr(raw, F.lit(5)))
               .when(raw.startswith("## "), F.substr(raw, F.lit(4)))
               .when(raw.startswith("# "), F.substr(raw, F.lit(3)))
               .when(raw.rlike(bullet), F.regexp_replace(raw, bullet, ""))
               .otherwise(raw))
    return (df.filter(F.col("h1").isNull() | (F.col("x.line_no") != F.col("h1")))
            .select("note_id", F.col("x.line_no").alias("line_no"), typ.alias("type"),
                    F.posexplode(_spans(content)).alias("k", "s"))
            .select("note_id", "line_no", "type", (F.col("k") + 1).cast("int").alias("span_no"),
                    F.col("s.text").alias("text"), F.col("s.bold").alias("bold"), F.col("s.italic").alias("italic")))


# --------------------------------------------------------------------------- plain text

HEADER_LINES = (r"\A(?:[^\S\n]*(?:---|\*\*(?:Title|URL|Resource Type|Study Series|Speaker/Author):\*\*[^\n]*)?"
                r"[^\S\n]*(?:\n|\z))*")


def plain_text(text: Column) -> Column:
    """Front matter, leading header lines and Markdown marks removed, then trimmed."""
    t = strip_frontmatter(drop_cr(text))
    t = F.regexp_replace(t, HEADER_LINES, "")
    t = F.regexp_replace(t, r"\*\*([^\n]+?)\*\*", "$1")
    t = F.regexp_replace(t, r"\*([^\n]+?)\*", "$1")
    t = F.regexp_replace(t, r"(?m)^#{1,6}(?U)\s+", "")
    t = F.regexp_replace(t, r"(?m)^-{3,}[ \t]*$", "")
    return strip(t)


def plain_text_corpus(notes: DataFrame) -> DataFrame:
    return notes.filter(F.col("text").isNotNull()).select("note_id", plain_text(F.col("text")).alias("text"))


def chunk_documents(docs: DataFrame, size: int = 1990) -> DataFrame:
    """Fixed-width chunks of ``size`` code points with no overlap; empty text gives none."""
    n = F.ceil(F.char_length("text") / F.lit(size)).cast("int")
    return (docs.filter(F.col("text").isNotNull() & (F.col("text") != ""))
            .select("note_id", "text", F.explode(F.sequence(F.lit(1), n)).alias("chunk_no"))
            .select("note_id", F.col("chunk_no").cast("int"),
                    F.substr(F.col("text"), (F.col("chunk_no") - 1) * size + 1, F.lit(size)).alias("text")))


# --------------------------------------------------------------------------- header fields

LABELS = {"title": "Title", "url": "URL", "speaker": "Speaker/Author", "series": "Study Series",
          "passages": "Passages"}


HEADER_LABEL = r"\*\*(?:" + "|".join([*LABELS.values(), "Resource Type", "Reference"]) + r"):\*\*"


def label_value(text: Column, label: str) -> Column:
    pat = r"\*\*" + label.replace("/", "/") + r":\*\*([^\n]*)"
    return F.nullif(strip(F.regexp_extract(text, pat, 1)), F.lit(""))


def _header_columns() -> list[Column]:
    t = drop_cr(F.col("text"))
    v = {k: label_value(t, lab) for k, lab in LABELS.items()}
    has_url = t.contains("**URL:**")
    guess = F.nullif(F.regexp_extract(F.substr(t, F.lit(1), F.lit(1000)), r"https?://\S+", 0), F.lit(""))
    url = F.when(has_url, F.when(F.lower(v["url"]) == "n/a", F.lit(None)).otherwise(v["url"])).otherwise(guess)
    series = F.when(F.lower(v["series"]) == "n/a", F.lit(None)).otherwise(v["series"])
    primary = F.nullif(strip(F.substring_index(v["passages"], ";", 1)), F.lit(""))
    return [v["title"].alias("title"), url.alias("url"), v["speaker"].alias("speaker"),
            series.alias("series"), v["passages"].alias("passages"), primary.alias("primary_passage")]


def header_fields(notes: DataFrame) -> DataFrame:
    """Bold-labelled header fields of transcript notes as columns."""
    return notes.select("note_id", *_header_columns())


# --------------------------------------------------------------------------- references

# Book dictionary for references: name and code.
BOOKS = [("orrin", "ORR"), ("tessaly", "TES"), ("1 vandor", "1VA"), ("2 vandor", "2VA"), ("mirrel", "MIR"),
         ("cassiar", "CAS"), ("lethe minor", "LEM"), ("quill", "QUI"), ("amberlin", "AMB")]


def _aliases(books=None):
    """(alias, name, code) for every name, lower-cased code and further alias, longest first, then dictionary order."""
    al = [(alias.lower(), name, code) for name, code, *more in books or BOOKS for alias in (name, code, *more)]
    return sorted(al, key=lambda a: -len(a[0]))


def _display(name: str) -> str:
    return " ".join(w[:1].upper() + w[1:] for w in name.split(" "))


def _reference(prefix: int = 2000, books=None) -> Column:
    """The reference that :func:`resolve_references` gives, as a struct of display and code.

    The words before each number are looked up in the list of aliases, so the text is read as often for ten aliases as
    for ten thousand.
    """
    aliases = _aliases(books)
    column = lambda values: F.split(F.lit("\n".join(values)), "\n", -1)
    sample = F.lower(F.substr(F.col("text"), F.lit(1), F.lit(prefix)))
    before = []
    for more in sorted({alias.count(" ") for alias, _, _ in aliases}):
        phrase = F.lit(r"(?U)\b(?=(\w+(?: \w+){%d})\.?\s+(\d+)\b)" % more)
        before.append(F.arrays_zip(F.regexp_extract_all(sample, phrase, 1).alias("phrase"), F.regexp_extract_all(sample, phrase, 2).alias("chapter")))
    known = F.transform(F.concat(*before), lambda x, i: nstruct(
        rank=F.array_position(column([alias for alias, _, _ in aliases]), x["phrase"]).cast("int"), i=i, chapter=x["chapter"]))
    best = F.array_min(F.filter(known, lambda x: x["rank"] > 0))

    def found(x):
        chapter = x["chapter"].try_cast("int").cast("string")
        return nstruct(display=F.concat(F.element_at(column([_display(name) for _, name, _ in aliases]), x["rank"]), F.lit(" "), chapter),
                       code=F.concat(F.element_at(column([code for _, _, code in aliases]), x["rank"]), F.lit("-"), chapter))

    unknown = nstruct(display=F.lit("Unknown"), code=F.lit("UNKNOWN-0"))
    return F.coalesce(F.get(F.transform(F.filter(F.array(best), lambda x: x.isNotNull()), found), 0), unknown)


def resolve_references(notes: DataFrame, prefix: int = 2000, books=None) -> DataFrame:
    """The main book-and-chapter reference in each transcript's opening text.

    Aliases are tried longest first; the first that matches wins with its
    first match. No match gives ``Unknown`` and ``UNKNOWN-0``.

    ``books`` is the caller's dictionary: (name, code, further aliases...) for each book, where names and aliases are
    words with single spaces between them. Names and codes are aliases, too.
    """
    return notes.select("note_id", _reference(prefix, books).alias("r")).select("note_id", "r.display", "r.code")


def passage_index(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Which notes mention which chapter, and how often: (code, chapter, note_id, n_mentions).

    ``dictionary`` (alias, code) holds any number of aliases of one to three words. The words before every number in the
    texts are joined with it. Of references that overlap, the one with the longest alias counts, then the earlier one.
    Copies of a note count once; different texts under one ``note_id`` are read on their own and counted together.
    """
    char = r"[\p{L}\p{Nd}_]"
    # backwards, a reference starts with its number, so the search stops at numbers only and not at every word
    backwards = F.reverse("text")
    number = F.lit(rf"(?U)(?=[0-9])(?<!{char})([0-9]+)(?!{char})(?=\s+\.?({char}+(?: {char}+){{0,2}})|)")
    numbers = F.reverse(F.arrays_zip(F.regexp_extract_all(backwards, number, 1).alias("chapter"), F.regexp_extract_all(backwards, number, 2).alias("words")))
    # exploded where it is made: Spark would search again to filter a column of arrays that may be empty
    refs = (notes.filter("text is not null").select("note_id", "text", F.xxhash64("text").alias("text_hash"))
            .select("note_id", "text_hash", F.posexplode(numbers).alias("last", "number")).filter("number.words != ''")
            .select("note_id", "text_hash", "last", F.reverse("number.chapter").alias("chapter"), F.lower(F.reverse("number.words")).alias("words")))

    known = dictionary.select(F.lower("alias").alias("alias"), "code")
    aliases = F.array_distinct(F.array(*[F.substring_index("words", " ", -n) for n in (1, 2, 3)]))
    refs = refs.withColumn("alias", F.explode(aliases)).drop("words").join(known, "alias")
    # references overlap if a number of one is in the other, as its chapter or in its alias
    refs = refs.withColumn("first", F.col("last") - F.regexp_count("alias", F.lit("(?<![^ ])[0-9]+(?![^ ])")))

    walk = Window.partitionBy("note_id").orderBy("text_hash", "first", "last")
    apart = F.col("first") > F.max("last").over(walk.rowsBetween(Window.unboundedPreceding, -1))
    refs = refs.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "cluster", F.sum("apart").over(walk.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.sort_array(F.collect_list(nstruct(rank=-F.length("alias"), first=F.col("first"), last=F.col("last"), code=F.col("code"), chapter=F.col("chapter"), text_hash=F.col("text_hash"))))

    def choose(kept, x):
        taken = F.exists(kept, lambda y: (y["text_hash"] == x["text_hash"]) & (y["first"] <= x["last"]) & (x["first"] <= y["last"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(x)))

    none = F.array().cast("array<struct<rank:int,first:int,last:int,code:string,chapter:string,text_hash:bigint>>")
    return (refs.groupBy("note_id", "cluster").agg(ranked.alias("refs"))
            .select("note_id", F.inline(F.aggregate("refs", none, choose)))
            .groupBy("code", F.regexp_replace("chapter", "^0+(?=[0-9])", "").alias("chapter"), "note_id").agg(F.count("*").alias("n_mentions")))


def reference_codes(text: Column) -> Column:
    """Distinct reference codes (CODE-chapter) found anywhere in the text, case-insensitive."""
    al = _aliases()
    import re
    alt = "|".join(re.escape(a).replace("\\ ", " ") for a, _, _ in al)
    pat = r"(?iU)\b(" + alt + r")\.?\s+(\d+)\b"
    m = F.create_map(*[x for a, _, code in al for x in (F.lit(a), F.lit(code))])
    names = F.regexp_extract_all(text, F.lit(pat), 1)
    chs = F.regexp_extract_all(text, F.lit(pat), 2)
    codes = F.transform(F.arrays_zip(names.alias("a"), chs.alias("c")), lambda z: F.concat(
        F.try_element_at(m, F.lower(z["a"])), F.lit("-"), z["c"].try_cast("int").cast("string")))
    return F.array_distinct(F.filter(codes, lambda c: c.isNotNull()))


def lost_references(lessons: DataFrame) -> DataFrame:
    """References in a lesson's draft that its edited text no longer has."""
    d = reference_codes(F.col("draft"))
    f = reference_codes(F.col("final_edited"))
    return (lessons.filter(F.col("draft").isNotNull() & (F.coalesce(F.col("final_edited"), F.lit("")) != ""))
            .select("lesson_id", F.explode(F.array_except(d, f)).alias("code")))


# --------------------------------------------------------------------------- sections

MARKERS = [("main_point_1", "**Main Point 1"), ("main_point_2", "**Main Point 2"),
           ("main_point_3", "**Main Point 3"), ("conclusion", "**Conclusion")]


def sections(text: Column) -> Column:
    """The marked sections of a transcript, in text order."""
    starts = F.array(*[nstruct(kind=F.lit(k), start=F.instr(text, m)) for k, m in MARKERS])
    present = F.array_sort(F.filter(starts, lambda s: s["start"] > 0),
                           lambda a, b: (a["start"] - b["start"]).cast("int"))
    n = F.length(text) + 1

    def sec(s, i):
        nxt = F.array_min(F.transform(F.filter(present, lambda o: o["start"] > s["start"]), lambda o: o["start"]))
        end = F.when(s["kind"] == "conclusion", n).otherwise(F.coalesce(nxt, n))
        return nstruct(pos=(i + 1).cast("int"), kind=s["kind"], text=strip(F.substr(text, s["start"], end - s["start"])))

    return F.transform(present, sec)


def split_sections(notes: DataFrame) -> DataFrame:
    """Main-point sections and conclusion of each transcript, in text order."""
    return (notes.filter(F.col("text").isNotNull())
            .select("note_id", drop_cr(F.col("text")).alias("t"))
            .select("note_id", F.explode(sections(F.col("t"))).alias("s"))
            .select("note_id", "s.pos", "s.kind", "s.text"))


def running_context(notes: DataFrame) -> DataFrame:
    """For every section, the text of all earlier sections of its note, blank-line separated.

    The output grows with the square of a note's section count (at most four
    here); nothing is capped.
    """
    secs = sections(F.col("t"))
    texts = F.col("texts")
    ctx = F.transform("secs", lambda s, i: nstruct(pos=s["pos"], n_prior=i.cast("int"),
                                                   context=F.array_join(F.slice(texts, 1, i), "\n\n")))
    return (notes.filter(F.col("text").isNotNull())
            .select("note_id", drop_cr(F.col("text")).alias("t"))
            .select("note_id", secs.alias("secs"))
            .select("note_id", "secs", F.transform("secs", lambda s: s["text"]).alias("texts"))
            .select("note_id", F.explode(ctx).alias("c"))
            .select("note_id", "c.pos", "c.n_prior", "c.context"))


def normalize_headers(notes: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Each transcript rewritten with a standard title, URL, series, speaker and reference header.

    The leading heading and lines of known header labels are replaced; other bold lines are text
    and stay. A given speaker in ``overrides`` (note_id, speaker) beats the extracted one.
    """
    df = notes.select("note_id", "text", *_header_columns(), _reference()["display"].alias("display"))
    if overrides is not None:
        df = df.join(overrides.select("note_id", F.col("speaker").alias("_sp")), "note_id", "left") \
            .withColumn("speaker", F.coalesce("_sp", "speaker"))
    t = drop_cr(F.col("text"))
    body = F.regexp_replace(t, r"\A(?:(?:# [^\n]*|" + HEADER_LABEL + r"[^\n]*|[^\S\n]*)\n)*", "")
    body = F.when(strip(body) == "", t).otherwise(body)
    header = F.concat_ws("\n",
                         F.concat(F.lit("# "), F.coalesce("title", F.lit("Untitled"))),
                         F.concat(F.lit("**URL:** "), F.coalesce("url", F.lit("n/a"))),
                         F.concat(F.lit("**Study Series:** "), F.coalesce("series", F.lit("n/a"))),
                         F.concat(F.lit("**Speaker/Author:** "), F.coalesce("speaker", F.lit("Unknown"))),
                         F.concat(F.lit("**Reference:** "), F.col("display")))
    return df.select("note_id", F.concat(header, F.lit("\n\n"), body).alias("text"))


# --------------------------------------------------------------------------- program days

ACRONYMS = ["hiit", "emom", "amrap", "rdl", "diy"]


def title_words(parts: Column) -> Column:
    """Words capitalised, known acronyms upper-cased, joined by spaces."""
    ac = F.array(*[F.lit(a) for a in ACRONYMS])
    return F.array_join(F.transform(parts, lambda w: F.when(F.array_contains(ac, F.lower(w)), F.upper(w))
                                    .otherwise(F.concat(F.upper(F.substr(w, F.lit(1), F.lit(1))),
                                                        F.lower(F.substr(w, F.lit(2)))))), " ")


def order_series(notes: DataFrame) -> DataFrame:
    """Each program's day notes ordered by day number with display titles."""
    w1 = Window.partitionBy("collection", "filename").orderBy("note_id")
    days = (notes.filter(F.col("filename").startswith("day_") & F.col("filename").endswith(".md"))
            .select("note_id", "collection", "filename")
            .withColumn("_r", F.row_number().over(w1)).filter("_r = 1"))
    stem = F.regexp_replace("filename", r"\.md$", "")
    parts = F.split(stem, "_", -1)
    p1 = F.get(parts, 1)
    day_key = F.when(p1.rlike(r"^[0-9]+$"), p1.try_cast("int")).otherwise(9999)
    nn = F.when(F.length(p1) < 2, F.lpad(p1, 2, "0")).otherwise(p1)
    rest = F.slice(parts, 3, 1 << 30)
    title = F.when(F.size(rest) > 0, F.concat(F.lit("Day "), nn, F.lit(" - "), title_words(rest))) \
        .otherwise(F.concat(F.lit("Day "), nn))
    w = Window.partitionBy("collection").orderBy("day_key", "filename")
    return (days.select("collection", "filename", F.coalesce(day_key, F.lit(9999)).cast("int").alias("day_key"),
                        title.alias("title"), title_words(F.split("collection", "_", -1)).alias("program_title"))
            .withColumn("seq", F.row_number().over(w).cast("int"))
            .select("collection", "filename", "seq", "day_key", "title", "program_title"))


def plan_renames(notes: DataFrame, proposals: DataFrame) -> DataFrame:
    """Check proposed new names against the folder snapshot.

    ``proposals`` has (collection, old, proposed). The new name is the first
    line of the proposal, trimmed, outer quotes stripped, ``.md`` ensured and
    the ``day_NN_`` prefix restored. ``target_exists`` when the name is taken in
    the starting snapshot or by another rename with a smaller old name.
    """
    first = strip(F.get(F.split(F.col("proposed"), "\n", -1), 0))
    unq = F.regexp_replace(first, r"^[\"']+|[\"']+$", "")
    md = F.when(unq.endswith(".md"), unq).otherwise(F.concat(unq, F.lit(".md")))
    pref = F.regexp_extract("old", r"^(day_\d{2}_)", 1)
    new = F.when((pref != "") & ~md.startswith(pref), F.concat(pref, F.regexp_replace(md, r"^_+", ""))).otherwise(md)
    p = proposals.select("collection", "old", new.alias("new"))
    snap = notes.select("collection", F.col("filename").alias("new")).distinct().withColumn("_taken", F.lit(True))
    w = Window.partitionBy("collection", "new").orderBy("old")
    ranked = p.withColumn("_first", F.row_number().over(w) == 1)
    # A rename is blocked by an earlier rename to the same name only when that one actually renames.
    out = ranked.join(snap, ["collection", "new"], "left")
    action = (F.when(F.col("new") == F.col("old"), "unchanged")
              .when(F.coalesce("_taken", F.lit(False)) | ~F.col("_first"), "target_exists")
              .otherwise("rename"))
    return out.select("collection", "old", "new", action.alias("action"))


# --------------------------------------------------------------------------- audit

PLACEHOLDERS = ["not provided", "skip:", "refer to the video", "specific exercise breakdown",
                "complete workout structure", "exercise sequence"]
SECTION = r"(?sm)^## Workout Plan[^\n]*(?:\n|\z)(.*?)(?=^##|\z)"


def completeness_audit(notes: DataFrame) -> DataFrame:
    """Audit each program-day note's ``## Workout Plan`` section."""
    t = drop_cr(F.col("text"))
    has_sec = t.rlike(r"(?m)^## Workout Plan")
    sec = F.when(has_sec, strip(F.regexp_extract(t, SECTION, 1)))
    low = F.lower(sec)
    placeholder = F.exists(F.array(*[F.lit(p) for p in PLACEHOLDERS]), lambda p: low.contains(p))
    status = (F.when(t.isNull(), "read_error").when(strip(t) == "", "empty")
              .when(~has_sec, "missing_section").when(sec == "", "empty_section")
              .when(placeholder, "placeholder_text").otherwise("complete"))
    sl = F.split(sec, "\n", -1)
    detail = F.when(status == "placeholder_text", F.substr(F.get(sl, 0), F.lit(1), F.lit(100)))
    preview = F.when(sec.isNotNull(), F.substr(F.array_join(F.slice(sl, 1, 2), " "), F.lit(1), F.lit(100)))
    return (notes.filter(~F.col("filename").startswith("_"))
            .select("note_id", "collection", "filename",
                    F.when(t.isNotNull(), t.startswith("---")).alias("has_frontmatter"),
                    status.alias("status"), detail.alias("detail"), preview.alias("preview")))


def completeness_rollup(audit: DataFrame) -> DataFrame:
    """Totals per collection plus an overall row (collection null)."""
    per = (audit.rollup("collection")
           .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "complete").alias("complete"),
                F.grouping("collection").alias("_g")))
    per = per.withColumn("incomplete", F.col("total") - F.col("complete"))
    flagged = F.sum(F.when((F.col("_g") == 0) & (F.col("incomplete") > 0), 1).otherwise(0)).over(
        Window.partitionBy(F.lit(1)))
    return per.select("collection", "total", "complete", "incomplete",
                      flagged.cast("long").alias("flagged_collections"))


def workout_audit_report(audit: DataFrame) -> DataFrame:
    """One Markdown audit report per program: a section per status, totals last."""
    order = F.array(*[F.lit(s) for s in ["read_error", "empty", "missing_section", "empty_section",
                                         "placeholder_text", "complete"]])
    lines = F.concat(F.lit("- "), F.col("filename"),
                     F.when(F.col("detail").isNotNull(), F.concat(F.lit(": "), F.col("detail"))).otherwise(F.lit("")))
    per_status = (audit.groupBy("collection", "status")
                  .agg(F.array_join(F.array_sort(F.collect_list(lines)), "\n").alias("body"),
                       F.count(F.lit(1)).alias("n")))
    sections = (per_status.groupBy("collection")
                .agg(F.sort_array(F.collect_list(F.struct(F.array_position(order, F.col("status")).alias("o"),
                                                          F.concat(F.lit("## "), F.col("status"), F.lit(" ("),
                                                                   F.col("n").cast("string"), F.lit(")\n\n"),
                                                                   F.col("body")).alias("t")))).alias("secs")))
    totals = audit.groupBy("collection").agg(F.count(F.lit(1)).alias("total"),
                                             F.count_if(F.col("status") == "complete").alias("complete"))
    return (totals.join(sections, "collection", "left")
            .select("collection", F.concat(
                F.lit("# Audit: "), F.col("collection"), F.lit("\n\n"),
                F.coalesce(F.array_join(F.transform("secs", lambda s: s["t"]), "\n\n"), F.lit("")),
                F.lit("\n\n## Totals\n\n- total: "), F.col("total").cast("string"),
                F.lit("\n- complete: "), F.col("complete").cast("string"),
                F.lit("\n- incomplete: "), (F.col("total") - F.col("complete")).cast("string"), F.lit("\n"))
                    .alias("text")))
