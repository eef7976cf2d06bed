"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each block is described by its path of tags and class
names and by its words, both hashed into vectors. A bidirectional LSTM reads the sequence in
either direction, so the label of a block also rests on everything before and after it. The
network learns from generated pages, whose blocks are labelled as they are laid out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, EXTRA = 192, 48, 6
HIDDEN = 24

# Elements without readable text of their own.
SILENT = "script|style|template|noscript|svg|iframe|object|title|head"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag in the key ends an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
DEEPEST = 512  # open elements; what is nested deeper counts as part of the last one
SCOPES = frozenset("article aside blockquote body div footer form header li main nav ol section table td ul".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<silent>script|style|template|noscript|svg|iframe|object|title)\b(?:[^>]*/>|.*?(?:</(?P=silent)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"<]*\"|'[^'<]*'|[^>\"'])*+[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_DIGIT = re.compile(r"[0-9]")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Block:
    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Text blocks in page order: (path, text, share of linked text). A path holds the tags
    above a block, each with its class, id and role names. Character references are decoded
    and white space becomes one blank. Tags may be left open or cut off."""
    stack: list[tuple[str, str]] = []
    out: list[tuple[tuple[str, ...], str, float]] = []
    block, at, links = None, 0, 0

    def close() -> None:
        nonlocal block
        if block is not None and (text := block.text()):
            out.append((block.path, text, min(1.0, block.linked / len(text))))
        block = None

    def read(raw: str) -> None:
        nonlocal block
        if block is None:
            if not raw.strip():
                return
            block = Block(tuple(x for _, x in stack))
        text = unescape(raw)
        block.parts.append(text)
        block.linked += len(text) * bool(links)

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            read(html[at:m.start()])
        at = m.end()
        if not (name := (m["name"] or "").lower()):
            continue
        if name == "a":
            links = 0 if m["end"] else 1
        if name in INLINE:
            if name in ("br", "img") and block is not None:
                block.parts.append(" ")
            continue
        close()
        links = 0
        if m["end"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            ends = ENDS.get(name, ()) if name in ENDS else {"p"}
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES:
                    break
            names = " ".join("".join(x) for x in _NAMES.findall(m["rest"])).lower() if "=" in m["rest"] else ""
            if not m["rest"].endswith("/") and len(stack) < DEEPEST:
                stack.append((name, f"{name} {names}" if names else name))
    if at < len(html):
        read(html[at:])
    close()
    return out


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed tags and names of a path; the innermost element counts separately as well."""
    x = np.zeros(PATH_SIZE, np.float32)
    for depth, step in enumerate(path):
        tag, *names = re.split(r"[^a-z0-9]+", step)
        for token in [tag, *(f".{n}" for n in names if n)] + [f"last {tag}"] * (depth == len(path) - 1):
            x[zlib.crc32(token.encode()) % PATH_SIZE] = 1
    return x


def text_vector(text: str, linked: float) -> np.ndarray:
    """Hashed words of a block, its length, links, digits and end."""
    words = text.lower().split()
    x = np.zeros(WORD_SIZE + EXTRA, np.float32)
    count = np.bincount([zlib.crc32(w.encode("utf-8", "surrogatepass")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
    x[:WORD_SIZE] = count / np.sqrt(count @ count)
    x[WORD_SIZE:] = (np.log1p(len(words)) / 3, linked, text[-1] in ".!?\"”»…:", _DIGIT.search(text) is not None, "©" in text, len(words) > 12)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Labeller:
    """Bidirectional LSTM over the blocks of a page, with one output per block."""

    def __init__(self, seed: int = 3):
        rng, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + EXTRA
        self.p = {f"{kind}{d}": rng.normal(0, 0.1, shape).astype(np.float32) for d in "fb"
                  for kind, shape in (("x", (size, 4 * HIDDEN)), ("h", (HIDDEN, 4 * HIDDEN)), ("c", (4 * HIDDEN,)))}
        self.p |= {"out": rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p[f"c{d}"][HIDDEN:2 * HIDDEN] += 1  # remember at first

    def _pass(self, z: np.ndarray, mask: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States of one direction; z (steps, pages, 4 * HIDDEN) has the inputs' share."""
        steps = range(len(z)) if d == "f" else range(len(z) - 1, -1, -1)
        h = c = np.zeros((z.shape[1], HIDDEN), np.float32)
        out = np.empty((*z.shape[:2], HIDDEN), np.float32)
        for t in steps:
            gates = z[t] + h @ self.p[f"h{d}"]
            i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g, on = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, tanh, on))
            c, h = np.where(on, new, c), np.where(on, o * tanh, h)
            out[t] = h
        return out

    def run(self, z: dict[str, np.ndarray], mask: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self._pass(z[d], mask, d, None if keep is None else keep.setdefault(d, [])) for d in "fb"], axis=2)
        return _sigmoid(states @ self.p["out"] + self.p["bias"]), states

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the blocks of a batch of pages."""
        keep: dict = {}
        p, states = self.run({d: x @ self.p[f"x{d}"] + self.p[f"c{d}"] for d in "fb"}, mask, keep)
        error = ((p - y) * mask / mask.sum()).astype(np.float32)
        grads = {"out": np.einsum("tp,tph->h", error, states), "bias": np.array([error.sum()], np.float32)}
        for k, d in enumerate("fb"):
            own = error[:, :, None] * self.p["out"][k * HIDDEN:(k + 1) * HIDDEN]
            dz, dh, dc, dw = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), 0, 0, 0
            for t, h0, c0, i, f, o, g, tanh, on in reversed(keep[d]):
                total = own[t] + dh
                live = total * on
                cell = dc * on + live * o * (1 - tanh ** 2)
                dz[t] = np.hstack([cell * g * i * (1 - i), cell * c0 * f * (1 - f), live * tanh * o * (1 - o), cell * i * (1 - g ** 2)])
                dw = dw + h0.T @ dz[t]
                dh = dz[t] @ self.p[f"h{d}"].T + total * ~on
                dc = cell * f + dc * ~on
            grads |= {f"h{d}": dw, f"x{d}": np.einsum("tpi,tpg->ig", x, dz, optimize=True), f"c{d}": dz.sum((0, 1))}
        return grads


# What generated pages are made of: per kind of block, names that sites give its container.
FURNITURE = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topnav links tabs pagination skip toc",
    "header": "header masthead top topbar banner branding logo site-header hero-bar",
    "footer": "footer foot bottom copyright colophon site-footer legal",
    "aside": "sidebar aside side widget related recommended popular trending more-stories rail tags author-box",
    "ad": "ad ads advert advertisement sponsor sponsored promo promotion banner-ad adslot dfp",
    "notice": "notice cookie cookies consent gdpr alert message popup modal overlay newsletter subscribe paywall disclaimer",
    "form": "form search login signup contact subscribe-form comment-form",
    "comments": "comments comment reader-comments discussion replies responses disqus respond thread",
    "share": "share social sharing follow buttons toolbar print meta byline-tools",
}
FURNITURE_TAGS = {"nav": "nav div ul", "header": "header div", "footer": "footer div", "aside": "aside div section", "ad": "div aside section ins",
                  "notice": "div section aside", "form": "form div", "comments": "section div ol", "share": "div ul"}
MAIN = "article main content post entry story body text post-content entry-content article-body main-content page prose"
PHRASES = ("home about contact login register search menu subscribe newsletter share follow us privacy policy terms of use all rights "
           "reserved copyright © cookies accept read more next previous comments reply posted by related articles advertisement sponsored").split()


def vocabulary(rng: np.random.Generator, size: int = 5000) -> list[str]:
    """Made-up words for generated pages."""
    letters = np.array(list("etaoinshrdlucmfwypvbgkéüñß"))
    return ["".join(letters[rng.integers(0, len(letters), n)]) for n in rng.integers(2, 10, size)]


def generated_page(rng: np.random.Generator, vocabulary: list[str]) -> tuple[str, list[int]]:
    """A page in a random layout, made up for training, and 1 for each block of its article."""
    parts: list[str] = []
    labels: list[int] = []

    def words(n: int) -> str:
        return " ".join([vocabulary[i] for i in rng.integers(0, len(vocabulary), n)])

    def sentence(n: int) -> str:
        return words(max(1, n)).capitalize() + rng.choice([".", ".", ".", "?", ""])

    def attributes(names: str) -> str:
        if rng.random() < 0.25:
            return ""
        own = rng.choice(names.split())
        noise = f" {words(1)[:5]}-{rng.integers(99)}" if rng.random() < 0.3 else ""
        return f' {rng.choice(["class", "class", "id"])}="{own}{noise}"'

    def leaf(tag: str, text: str, label: int) -> None:
        closing = "" if tag in ("p", "li") and rng.random() < 0.1 else f"</{tag}>"
        inner = f"<b>{text}" + "</b>" * (rng.random() < 0.7) if rng.random() < 0.08 else text
        parts.append(f"<{tag}>{inner}{closing}")
        labels.append(label)

    def furniture(kind: str) -> None:
        tag = rng.choice(FURNITURE_TAGS[kind].split())
        named = attributes(FURNITURE[kind])
        if tag in ("div", "section", "ul", "ol", "ins") and not named:  # else nothing tells what it is
            named = f' class="{FURNITURE[kind].split()[0]}"'
        parts.append(f"<{tag}{named}>")
        if kind in ("nav", "share") or rng.random() < 0.2:
            for _ in range(rng.integers(2, 9)):
                text = str(rng.choice(PHRASES)) if rng.random() < 0.4 else words(rng.integers(1, 3))
                leaf("li", f'<a href="/{rng.integers(99)}">{text}</a>', 0)
        else:
            if rng.random() < 0.4:
                leaf(str(rng.choice(["h2", "h3", "h4"])), str(rng.choice(PHRASES)).capitalize(), 0)
            for _ in range(rng.integers(1, 7 if kind == "comments" else 4)):
                text = " ".join(rng.choice(PHRASES, rng.integers(1, 7))) if rng.random() < 0.4 else sentence(rng.integers(1, 40))
                if rng.random() < 0.35 and tag not in ("ul", "ol"):
                    parts.append(text if parts[-1].endswith(f"{named}>") else f"<div>{text}</div>")
                    labels.append(0)
                else:
                    leaf(str(rng.choice(["p", "div", "p", "h3", "h4"])), text, 0)
        parts.append(f"</{tag}>")

    def some(kinds: list[str], chance: float) -> None:
        for kind in rng.permutation(kinds):
            if rng.random() < chance:
                furniture(str(kind))

    wrapped = rng.random() < 0.3
    parts.append(f"<html><body><div{attributes('wrapper page container site layout')}>" if wrapped else "<html><body>")
    some(["header", "nav", "notice", "ad", "form"], 0.45)
    tag = rng.choice(["article", "article", "main", "div", "section"])
    parts.append(f"<{tag}{attributes(MAIN) or (' class=content' if tag in ('div', 'section') else '')}>")
    if rng.random() < 0.85:
        leaf(str(rng.choice(["h1", "h1", "h2"])), sentence(rng.integers(1, 14)), 1)
    for _ in range(int(rng.choice([1, 2, 4, 8, 16, 30]) * rng.uniform(0.6, 1.4)) + 1):
        kind = rng.random()
        if kind < 0.8:
            leaf("p", sentence(int(rng.choice([1, 2, 5, 15, 40, 90]))), 1)
        elif kind < 0.86:
            leaf(str(rng.choice(["h2", "h3", "h4"])), sentence(rng.integers(1, 8)), 1)
        elif kind < 0.9:
            parts.append("<ul>")
            for _ in range(rng.integers(2, 6)):
                leaf("li", sentence(rng.integers(1, 15)), 1)
            parts.append("</ul>")
        elif kind < 0.92:
            leaf(str(rng.choice(["blockquote", "pre", "figcaption", "td"])), sentence(rng.integers(2, 25)), 1)
        else:
            furniture(str(rng.choice(["ad", "ad", "share", "aside", "notice", "form"])))
    if rng.random() < 0.15:
        furniture("comments")
    parts.append(f"</{tag}>")
    some(["comments", "aside", "ad", "share", "form", "nav", "notice"], 0.3)
    some(["footer"], 0.8)
    parts.append("</div></body></html>" if wrapped else "</body></html>")
    return "".join(parts), labels


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as (steps, pages, values) and which of these are blocks."""
    out = np.zeros((max(map(len, pages)), len(pages), *pages[0].shape[1:]), np.float32)
    mask = np.zeros(out.shape[:2], bool)
    for i, page in enumerate(pages):
        out[:len(page), i], mask[:len(page), i] = page, True
    return out, mask


@lru_cache
def fit_labeller(pages: int = 2000, passes: int = 8, seed: int = 3) -> Labeller:
    """Train on ``pages`` generated pages by Adam, ``passes`` times over. Equal arguments
    give the same network, trained once per process. The work doesn't depend on the pages that are read later."""
    rng, net, data = np.random.default_rng(seed), Labeller(seed), []
    lexicon = vocabulary(rng)
    while len(data) < pages:
        html, labels = generated_page(rng, lexicon)
        found = blocks_of(html)
        if len(found) == len(labels):  # else two blocks ran into one
            data.append((np.stack([np.r_[path_vector(p), text_vector(t, linked)] for p, t, linked in found]), np.array(labels, np.float32)[:, None]))
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    data.sort(key=lambda page: len(page[0]))
    batches, step = [data[i:i + 32] for i in range(0, len(data), 32)], 0
    for epoch in range(passes):
        for b in rng.permutation(len(batches)):
            x, mask = _padded([page for page, _ in batches[b]])
            x *= rng.random(x.shape, np.float32) > 0.1  # rely on no single name or word
            x[:, :, PATH_SIZE:PATH_SIZE + WORD_SIZE] *= rng.random((*mask.shape, 1), np.float32) > 0.3
            step += 1
            for k, g in net.gradients(x, mask, _padded([y for _, y in batches[b]])[0][:, :, 0]).items():
                one, two = moment[k]
                one += 0.1 * (g - one)
                two += 0.01 * (g * g - two)
                rate = 0.01 * (1 - 0.9 * epoch / passes)
                net.p[k] -= rate * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)
    return net


def main_texts(pages: list[str | None], net: Labeller, known: dict | None = None) -> list[str]:
    """Main text of each page: its article's blocks, joined by line breaks."""
    known = {} if known is None else known
    found = [blocks_of(html or "") for html in pages]
    out = [""] * len(pages)
    order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))

    def share(path: tuple[str, ...]) -> np.ndarray:  # of a path in the gates; pages repeat their paths
        if path not in known:
            if len(known) > 20_000:
                known.clear()
            x = path_vector(path)
            known[path] = np.hstack([x @ net.p[f"x{d}"][:PATH_SIZE] + net.p[f"c{d}"] for d in "fb"])
        return known[path]

    words = np.hstack([net.p[f"x{d}"][PATH_SIZE:] for d in "fb"])
    while order:
        size = max(1, min(256, 40_000 // len(found[order[0]])))
        now, order = order[:size], order[size:]
        z, mask = _padded([np.stack([share(p) for p, _, _ in found[i]]) + np.stack([text_vector(t, a) for _, t, a in found[i]]) @ words for i in now])
        chance, _ = net.run({"f": z[:, :, :4 * HIDDEN], "b": z[:, :, 4 * HIDDEN:]}, mask)
        for k, i in enumerate(now):
            out[i] = "\n".join(t for (_, t, _), p in zip(found[i], chance[:, k]) if p >= 0.5)
    return out


def extract_text(pages: DataFrame, net: Labeller, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``name`` (replaced if it exists).
    NULL, empty and blockless pages give an empty text; repeated rows stay."""
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict = {}
        for batch in batches:
            texts: list[str] = []
            for i in range(0, len(batch), 500):
                texts += main_texts(batch.iloc[i:i + 500].tolist(), net, known)
            yield pd.Series(texts, dtype=object)

    return pages.withColumn(name, extracted(F.col(html)))
