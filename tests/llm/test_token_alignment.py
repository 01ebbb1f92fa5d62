"""Token groups and links against whole-text encodings and a walk over all bytes."""

import hashlib
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sanitas.llm.shared import tokenizer_file
from sanitas.llm.token_alignment import align_tokens, aligned_documents, link_counts, rate_links
from sanitas.llm.word_bpe import byte_alphabet

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
TEXTS = [
    "Hello there, unbelievable tokenizers!", "a  b   c \n\n  d\te ", "  lead and trail  ", "é日本 😀 naïve½ ²³", "<|endoftext|> </s> <unk> <0x0A> x", "it's we'll 12345 v1.2",
    "a▁b", "", None, " ", "\n", "x\x1c y\x85 z\xa0 w　 v", "word " * 30_000, "ties ties", "ties ties", "\r\n end;\r\n } \r", "​ zero​width",
]


class Plain:
    """Encodes whole texts with the two libraries and compares all bytes."""

    def __init__(self):
        self.a, self.b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
        self.a.encode_special_tokens = True
        self.back = {c: b for b, c in enumerate(byte_alphabet())}

    def sides(self, text):
        a = self.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = self.b.encode(text) if text else []
        strings_a = [bytes(self.back[c] for c in self.a.id_to_token(i)) for i in a]
        strings_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [self.b.id_to_piece(i)]]
        if not text or not b"".join(strings_a) == b"".join(strings_b) == (" " + text).encode():
            return [], []
        return [self.ends(ids, strings) for ids, strings in ((a, strings_a), (b, strings_b))]

    @staticmethod
    def ends(ids, strings):
        at, out = 0, []
        for i, s in zip(ids, strings, strict=True):
            out.append((i, at, at := at + len(s)))
        return out

    def row(self, text):
        a, b = self.sides(text)
        cuts = sorted({t[2] for t in a} & {t[2] for t in b})
        links = [(x[0], y[0]) for c in cuts for x in a if x[2] == c for y in b if y[2] == c] if len(a) < 1000 else [(x[0], y[0]) for x, y in zip(a, b, strict=True)]
        groups, since = [], 0
        for cut in cuts if len(a) < 1000 else []:
            groups.append("|".join(",".join(str(i) for i, _, end in side if since < end <= cut) for side in (a, b)))
            since = cut
        return len(a), len(b), len(cuts), ";".join(groups), links, sum(x[1] < y[2] and y[1] < x[2] for x in a for y in b) if len(a) < 1000 else None


def test_same_groups_as_whole_texts(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)] + [(None, "no id", None)], "doc_id long, text string, groups string").repartition(3)
    aligned = align_tokens(docs, *FILES).cache()
    plain = Plain()
    expected = {k: plain.row(t) for k, t in [*enumerate(TEXTS), (None, "no id")]}
    for r in aligned.collect():
        n_a, n_b, n_groups, groups, _, pairs = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == (n_a, n_b, n_groups), r.doc_id
        assert pairs is None or (r.groups, r.n_overlaps) == (groups, pairs), r.doc_id
    assert sum(not e[0] for e in expected.values()) < 7

    counts = Counter(link for e in expected.values() for link in e[4])
    assert {(r.a, r.b): r.n for r in link_counts(aligned).collect()} == counts
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    for r in rate_links(aligned, link_counts(aligned)).collect():
        links = expected[r.doc_id][4]
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    empty = align_tokens(docs.limit(0), *FILES)
    assert rate_links(empty, link_counts(empty)).count() == 0


def test_documents(spark, sf0001):
    plain = Plain()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = aligned_documents(spark, sf0001).collect()
    assert {r.doc_id for r in got} == texts.keys()
    for r in got:
        if len(texts[r.doc_id] or "") < 1500:
            n_a, n_b, n_groups, groups, *_ = plain.row(texts[r.doc_id])
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, n_groups, n_groups, hashlib.sha256(groups.encode()).hexdigest() if groups else "")
