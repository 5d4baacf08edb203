"""Main text of web pages by a recurrent labeller that reads a page's blocks in both directions.

Each block is a vector of hashed path names, hashed words and its shape. A bidirectional LSTM
carries the page's context to every block, and a logistic unit says whether the block belongs
to the article. The network is trained on pages laid out at random from real blocks of a
bounded sample, so each block's role is known: articles under the usual names, between menus,
headers, footers, sidebars, notices, adverts, forms and reader comments.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundline.llm.common import ship_package, slices
from fundline.llm.html_blocks import Block, text_blocks

SAMPLE = 200  # pages whose blocks the training pages are made of
PATHS, WORDS, SHAPE = 192, 16, 4
HIDDEN = 24
STEPS, BATCH = 500, 24

# names under which sites put parts that don't belong to the article, and the article itself
OTHER_PARTS = {
    "nav": "menu nav navbar navigation breadcrumb breadcrumbs toc pagination pager",
    "header": "header masthead topbar branding logo site",
    "footer": "footer copyright legal colophon bottom",
    "aside": "sidebar aside related widget recommended popular trending tags archive",
    "div": "ad ads advert advertisement banner sponsored promo cookie consent notice alert newsletter subscribe share social popup modal",
    "form": "form search login signup contact",
    "section": "comments comment replies discussion respond disqus reader",
}
ARTICLE_PARTS = "content article post entry body main story text page"


def _slot(text: str, size: int) -> int:
    return zlib.crc32(text.encode()) % size


def features(blocks: list[Block]) -> np.ndarray:
    """One vector per block."""
    out = np.zeros((len(blocks), PATHS + WORDS + SHAPE), dtype=np.float32)
    for row, (path, text, linked) in zip(out, blocks, strict=True):
        for name in path:
            row[_slot(name, PATHS)] = 1
        words = text.split()
        for w in words[:: max(1, len(words) // 32)]:  # evenly over the whole block
            row[PATHS + _slot(w.lower(), WORDS)] += 1 / 32
        row[-4:] = min(len(words), 100) / 100, linked, text[-1] in ".!?:;\"'»“”…", 1
    return out


def _scan(x: np.ndarray, w: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
    """LSTM states over (time, page, feature); ``keep`` gets what the backward pass needs."""
    n = u.shape[0]
    h = c = np.zeros((x.shape[1], n), dtype=np.float32)
    given, out = x @ w, np.empty((*x.shape[:2], n), dtype=np.float32)
    for t in range(len(x)):
        z = given[t] + h @ u
        gates = 1 / (1 + np.exp(-z[:, : 3 * n]))
        g = np.tanh(z[:, 3 * n :])
        i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
        before, last = c, h
        c = f * c + i * g
        s = np.tanh(c)
        out[t] = h = o * s
        if keep is not None:
            keep.append((i, f, o, g, before, last, s))
    return out


def _scan_back(x, w, u, kept, dout) -> tuple[np.ndarray, np.ndarray]:
    dw, du = np.zeros_like(w), np.zeros_like(u)
    dh = dc = np.zeros_like(dout[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, before, last, s = kept[t]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - s * s)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * s * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        dw += x[t].T @ dz
        du += last.T @ dz
        dh, dc = dz @ u.T, dc * f
    return dw, du


Weights = dict[str, np.ndarray]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, and the order that reverses each within its length."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((int(sizes.max()), len(pages), PATHS + WORDS + SHAPE), dtype=np.float32)
    for k, p in enumerate(pages):
        x[: len(p), k] = p
    t = np.arange(len(x))[:, None]
    return x, np.where(t < sizes, sizes - 1 - t, t)


def _turn(x: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.take_along_axis(x, order[:, :, None], axis=0)


def label(pages: list[np.ndarray], w: Weights) -> list[np.ndarray]:
    """For each page, the log odds of each block to belong to the article."""
    x, order = _padded(pages)
    score = _scan(x, w["wf"], w["uf"]) @ w["of"] + _turn(_scan(_turn(x, order), w["wb"], w["ub"]), order) @ w["ob"] + w["bias"]
    return [score[: len(p), k, 0] for k, p in enumerate(pages)]


def random_page(blocks: list[str], rng: random.Random) -> tuple[list[Block], list[int]]:
    """A made-up page of given texts, with the role of each block."""
    page: list[Block] = []
    roles: list[int] = []

    def put(path: tuple[str, ...], count: int, role: int, short: bool = False, linked: float = 0.0) -> None:
        for _ in range(count):
            text = rng.choice(blocks)
            page.append((path, " ".join(text.split()[: rng.randint(1, 4)]) if short else text, linked))
            roles.append(role)

    wrap = ("html", "body", *(["div", rng.choice(["wrapper", "container", "page", "site", "layout"])] if rng.random() < 0.5 else []))

    def other(kinds: list[str], inside: tuple[str, ...] = ()) -> None:
        kind = rng.choice(kinds)
        names = OTHER_PARTS[kind].split()
        tag = kind if rng.random() < 0.6 or kind == "div" else rng.choice(["div", "section", "ul"])
        named = rng.sample(names, rng.randint(1, 2)) if tag != kind or kind in ("div", "section") or rng.random() < 0.4 else []
        menu = kind in ("nav", "aside") and rng.random() < 0.8
        leaf = ("ul", "li") if menu else rng.choice([(), ("p",), ("div",), ("h3",), ("article", "p"), ("span",)] if kind == "section" else [(), ("p",), ("div",), ("h3",)])
        put((*wrap, *inside, tag, *named, *leaf), rng.randint(1, 7 if menu else 4), 0, short=menu or rng.random() < 0.3, linked=float(menu))

    for _ in range(rng.randint(0, 4)):
        other(["nav", "header", "div", "form", "aside"])
    tag = rng.choice(["article", "article", "main", "div", "section"])
    body = (tag, *(rng.sample(ARTICLE_PARTS.split(), rng.randint(1, 2)) if tag in ("div", "section") or rng.random() < 0.3 else []))
    if rng.random() < 0.3:
        body = ("main", *body)
    if rng.random() < 0.95:
        put((*wrap, *body, rng.choice(["h1", "h1", "h2"])), rng.randint(0, 1), 1, short=rng.random() < 0.5)
        for _ in range(rng.randint(1, 5)):
            leaf = rng.choice([("p",)] * 6 + [("ul", "li"), ("blockquote",), ("h2",), ("h3",), (), ("pre",), ("table", "tr", "td")])
            put((*wrap, *body, *leaf), rng.randint(1, 5), 1, short=rng.random() < 0.15)
            if rng.random() < 0.4:
                other(["div", "aside", "form", "nav"], body)
    if rng.random() < 0.3:
        other(["section"], body if rng.random() < 0.4 else ())
    for _ in range(rng.randint(0, 4)):
        other(["footer", "section", "aside", "div", "form", "nav"])
    return page, roles


def train(texts: list[str], seed: int = 7) -> Weights:
    """Fit the network on random pages of these texts, by Adam on the mean log loss."""
    rng, init = random.Random(seed), np.random.default_rng(seed)
    d = PATHS + WORDS + SHAPE
    shapes = {"wf": (d, 4 * HIDDEN), "uf": (HIDDEN, 4 * HIDDEN), "wb": (d, 4 * HIDDEN), "ub": (HIDDEN, 4 * HIDDEN), "of": (HIDDEN, 1), "ob": (HIDDEN, 1), "bias": (1,)}
    w = {k: (init.standard_normal(s) * 0.15).astype(np.float32) for k, s in shapes.items()}
    m, v = ({k: np.zeros_like(x) for k, x in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        pages = [p for p in (random_page(texts, rng) for _ in range(BATCH)) if p[0]]
        x, order = _padded([features(p) for p, _ in pages])
        y, real = (np.zeros((*x.shape[:2], 1), dtype=np.float32) for _ in range(2))
        for k, (_, roles) in enumerate(pages):
            y[: len(roles), k, 0], real[: len(roles), k, 0] = roles, 1
        kept_f, kept_b = [], []
        back = _turn(x, order)
        hf, hb = _scan(x, w["wf"], w["uf"], kept_f), _scan(back, w["wb"], w["ub"], kept_b)
        turned = _turn(hb, order)
        p = 1 / (1 + np.exp(-(hf @ w["of"] + turned @ w["ob"] + w["bias"])))
        d = (p - y) * real / real.sum()
        g = {"of": np.einsum("tbh,tbo->ho", hf, d), "ob": np.einsum("tbh,tbo->ho", turned, d), "bias": d.sum((0, 1))}
        g["wf"], g["uf"] = _scan_back(x, w["wf"], w["uf"], kept_f, d @ w["of"].T)
        g["wb"], g["ub"] = _scan_back(back, w["wb"], w["ub"], kept_b, _turn(d @ w["ob"].T, order))
        rate = 0.01 * min(1, 3 * (1 - step / (STEPS + 1)))
        for k in w:
            m[k] = 0.9 * m[k] + 0.1 * g[k]
            v[k] = 0.99 * v[k] + 0.01 * g[k] ** 2
            w[k] = (w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def sample_texts(df: DataFrame, page: str = "html") -> list[str]:
    """The distinct block texts of ``SAMPLE`` different whole pages.

    The pages are chosen by their hashes alone, so no others reach the driver.
    """
    pages = df.where(F.length(page) > 0).select(F.xxhash64(page).alias("code"), F.col(page).alias("h"))
    chosen = F.broadcast(pages.select("code").distinct().orderBy("code").limit(SAMPLE))
    sample = pages.join(chosen, "code", "left_semi").dropDuplicates(["code"]).select("h").collect()
    return sorted({b[1] for r in sample for b in text_blocks(r["h"])})


def main_text(df: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """``key, text``: the blocks of each page's article, joined by an empty line.

    Null and empty pages, and pages without an article, give the empty text. Repeated rows
    stay; of the other columns, ``url`` is kept if there is one. The network is trained on the
    driver from the blocks of ``SAMPLE`` pages, chosen by hash.
    """
    ship_package(df.sparkSession)
    kept = [c for c in (key, "url") if c in df.columns]
    sent = df.sparkSession.sparkContext.broadcast(train(sample_texts(df, page) or ["Text."]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_page", 2_000_000):
            pages = [text_blocks(h or "") for h in batch["_page"].to_pylist()]
            found = [""] * len(pages)
            # pages of similar length side by side, some thousand blocks at a time
            order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
            while order:
                size = max(1, min(256, 20_000 // len(pages[order[-1]])))
                group, order = order[-size:], order[:-size]
                for k, odds in zip(group, label([features(pages[k]) for k in group], sent.value), strict=True):
                    found[k] = "\n\n".join(b[1] for b, o in zip(pages[k], odds, strict=True) if o > 0)
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(found, type=pa.string())], names=[*kept, "text"])

    rows = df.select(*kept, F.col(page).alias("_page"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(extract, f"{schema}, text string")
