"""Each operator against a plain Python version, on small invented documents."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonscope.llm import chat, exact, grammar, lines, mixing, near, packing, passages, quality, sharding, toxicity
from seasonscope.llm.tokens import WordEncoder, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"


def _texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, NULL, empty, long and odd ones."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu") for b in ("n", "ra", "mé", "s.")]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(90)) for _ in range(n))
    texts: dict[int, str | None] = {k: prose(rng.randrange(1, 120)) for k in range(60)}
    base, passage = prose(200), prose(50)
    texts |= {60: base, 61: base.replace(" ", "\n "), 62: base + " end", 63: base.upper(), 64: None, 65: "", 66: " \t\n"}
    texts |= {67: prose(30) + " " + passage + " " + prose(20), 68: passage + " " + prose(9), 69: "a b\nc d\na b\nc d"}
    texts |= {70: "x " * 300, 71: prose(6000), 72: "one\x1ctwo three <|endoftext|> İ", 73: "one two\nthree four\nfive", 74: "zero\none two\nthree four"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("en", "de", None)[k % 3], ("a", "b", "c", None)[k % 4], "clash", "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_groups_follow_every_link(docs, texts):
    sets = {k: _shingles(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near.near_groups(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (k, len(s), group[k], group[k] == k) for k, s in sets.items()
    }
    assert {r.doc_id for r in near.drop_near_copies(docs).collect()} == {k for k in sets if group[k] == k}


def test_near_groups_of_many_blocks(spark, monkeypatch):
    """Chains of ever further edits: large clusters whose documents are only partly linked."""
    monkeypatch.setattr(near, "BLOCK", 4)
    rng = random.Random(11)
    rows = []
    for family in range(4):
        words = [f"f{family}w{k}" for k in range(80)]
        for k in range(40):
            rows.append((len(rows), " ".join(words)))
            for _ in range((0, 1, 2, 6)[family]):
                words[rng.randrange(80)] = f"n{len(rows)}x{rng.randrange(99)}"
            if k % 13 == 5:  # a stray version, near none or few of the others
                rows.append((len(rows), " ".join(w if j % 9 else f"s{k}{j}" for j, w in enumerate(words))))
    sets = {k: _shingles(t) for k, t in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group |= {k: low for k, g in group.items() if g == high}
    found = near.near_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(set(group.values())) > 10
    assert {r.doc_id: r.component_id for r in found} == group


def test_short_near_copies_are_found_whatever_their_estimate(spark):
    """Texts of eight and seven words, of similarity 0.75, whose signatures look less alike."""
    words = {k: [f"q{k}w{j}" for j in range(8)] for k in (679, 3971, 9071, 14802)}
    rows = [row for k, own in words.items() for row in ((2 * k, " ".join(own)), (2 * k + 1, " ".join(own[:7])))]
    found = near.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k, _ in rows}


def test_exact_groups(docs, texts):
    groups: dict[str, list[int]] = {}
    for k, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(k)
    expected = {(k, min(g), len(g), k == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {tuple(r) for r in exact.copy_groups(docs).collect()} == expected
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_mix_meets_targets_and_limits(docs, texts):
    rows = mixing.plan_mix(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert all(t <= 2 * s for t, s in targets.values()) and all(r.copies <= 2 for r in rows)
    again = {(r.doc_id, r.copies) for r in mixing.plan_mix(docs.repartition(2)).select("doc.doc_id", "copies").collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    mix = [r.doc_id for r in mixing.mix_sources(docs).collect()]
    assert Counter(mix) == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert all(a != b for a, b in zip(mix, mix[1:]))


def test_mix_equals_a_plain_water_level(spark):
    # Sources b and NULL are too small for their weights, so their surplus goes to a and c.
    words = {"a": 400, "b": 10, "c": 300, None: 20}
    docs = spark.createDataFrame([(k, "w " * n, s) for k, (s, n) in enumerate(words.items())] * 2, "doc_id long, text string, source string")
    found = {r.source: r.target for r in mixing.plan_mix(docs).select("doc.source", "target").collect()}
    weights = dict(zip(["a", "b", "c", None], (3, 1, 2, 3)))
    left, full = 1.5 * 2 * sum(words.values()), {}
    while over := [s for s in words if s not in full and left * weights[s] / sum(weights[x] for x in words if x not in full) > 4 * words[s]]:
        full |= {s: 4 * words[s] for s in over}
        left = 1.5 * 2 * sum(words.values()) - sum(full.values())
    rest = sum(weights[s] for s in words if s not in full)
    assert found == pytest.approx({s: full.get(s, left * weights[s] / (rest or 1)) for s in words})


def test_packing_round_trip(docs, texts):
    rows = packing.pack(docs, length=64).collect()
    tokenizer = Tokenizer.from_str(read_vocabulary())
    for k, t in texts.items():
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in own)
        expected = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert ids == b"".join(i.to_bytes(4, "little") for i in expected)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1)


@pytest.mark.parametrize("capacity", [1000, 3])
def test_pieces_are_encoded_once(monkeypatch, capacity):
    """Words that differ in case and signs alone share their pieces' ids."""
    encoded = []
    encode = WordEncoder._encode_pieces
    monkeypatch.setattr(WordEncoder, "_encode_pieces", lambda self, t, own: encoded.extend(own) or encode(self, t, own))
    # Made-up texts: contractions, digits, a special token, other scripts and white space at the ends.
    texts = ["Tree, tree. (TREE) tree", "", " tree's a1b\n", "<|endoftext|>tree \u6f22\u5b57 \u0130s \u00c9t\u00e9,", "tree\u2019s ,tree.,"]
    encoder = WordEncoder(read_vocabulary(), capacity)
    ids = [x for k in range(len(texts)) for x in encoder.encode(pa.array(texts[k : k + 1]), 2).to_pylist()]
    expected = [[*x.ids, 2] for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, encoder.dtype).tolist() for x in ids] == expected
    if capacity == 1000:
        assert encoded.count("tree") == 1


@pytest.mark.parametrize("common", [passages.COMMON, 1, 2])
def test_passages_go_everywhere(docs, texts, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    runs = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for r in passages.remove_passages(docs).collect():
        own = words[r.doc_id]
        gone = {j for i in range(len(own) - 34) if runs[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_snippets_beyond_two_places_are_settled():
    texts = pa.array([b"x", b"x", b"y", b"x", b"x", b"x"])
    rows, settled = passages.examples(texts, np.array([1, 1, 1, 1, 1, 2]), np.array([5, 5, 6, 7, 9, 9]))
    assert dict(zip(rows.tolist(), settled.tolist())) == {0: False, 3: False, 4: True, 5: False, 2: False}


def test_very_common_passages_go(spark):
    common, tail = " ".join(f"c{k}" for k in range(9)), " ".join(f"t{k}" for k in range(40))
    rows = [(k, " ".join([f"own{k}", *[common] * 12, f"{k}end"])) for k in range(30)] + [(30, tail), (31, f"{tail} {common}")]
    found = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert kept == {**{k: f"own{k} {k}end" for k in range(30)}, 30: "", 31: common}


def test_later_line_runs_go(docs):
    kept = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    assert kept[73] == "one two\nthree four\nfive"
    assert kept[74] == "zero"
    assert kept[69] == "a b\nc d"
    assert kept[64] == ""


def test_removed_lines_equal_a_plain_search(spark):
    # Invented lines: short ones, long ones, blank ones, and ones that differ in outer white space only.
    rng = random.Random(9)
    pool = [f"line {k}" for k in range(25)] + [" ".join(f"{k}w{i}" for i in range(n)) for k in range(4) for n in (34, 35, 60)] + ["", "  ", " line 3 "]
    texts = {k: "\n".join(rng.choices(pool, k=rng.randrange(1, 12))) for k in range(120)} | {120: None, 121: ""}
    first, runs = {}, []
    for k, text in texts.items():
        own = [x.strip() for x in (text or "").split("\n") if x.strip()]
        for size in (1, 2):
            for start in range(len(own) - size + 1):
                run = tuple(own[start : start + size])
                first.setdefault(run, (k, start))
                if size == 2 or len(own) == 1 or len(run[0].split()) >= 35:
                    runs.append((k, start, run))
    gone = {(k, start + i) for k, start, run in runs if first[run] < (k, start) for i in range(len(run))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    for k, text in texts.items():
        spoken = [x for x in (text or "").split("\n") if x.strip()]
        left = [x for i, x in enumerate(spoken) if (k, i) not in gone]
        assert (found[k].n_lines, found[k].n_removed) == (len(spoken), len(spoken) - len(left))
        assert [x for x in found[k].text.split("\n") if x.strip()] == left
    assert gone


def test_later_single_lines_go(spark):
    """A long line between other neighbours and a text of one line are runs of their own."""
    long, short = " ".join(f"l{k}" for k in range(35)), " ".join(f"s{k}" for k in range(34))
    texts = [f"a\n{long}\nb", f"c\n{long} \nd", "only line", "only line", f"e\n{short}\nf", f"g\n{short}\nh", "e", "new", "new\ni"]
    kept = ["c\nd", "", ""]
    found = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {**dict(enumerate(texts)), **dict(zip((1, 3, 6), kept))}
    assert {r.doc_id: r.n_removed for r in found if r.n_removed} == {1: 1, 3: 1, 6: 1}


def test_quality_counts(docs, texts):
    for r in quality.judge(docs).collect():
        own = WORD.findall(texts[r.doc_id] or "")
        runs = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        again = {j for i in range(len(own) - 7) if runs[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(again))
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if WORD.search(x)]
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id] or ""))
        assert r.base_failed == (len(own) < 20 or 100 * len(again) > 30 * len(own))
        assert not (r.base_failed and r.kept)


def test_limits_become_a_groups_own_as_it_grows(spark):
    # Word lengths are 4 in the first source and 8 in the second, which has most rows of the language.
    rows = [("en", "a", 4.0)] * 5 + [("en", "b", 8.0)] * 45 + [(None, None, 8.0)] * 3
    shares = [f"0D AS {c}" for c in quality.SHARES if c != "word_length"]
    judged = spark.createDataFrame(rows, "lang string, source string, word_length double").selectExpr("*", *shares)
    found = {r.of_source: (r.word_length_low, r.word_length_high) for r in quality.adaptive_limits(judged).collect()}
    typical = (5 * 4 + 200 * 8) / 205
    assert found["a"] == pytest.approx((typical - 2, typical + 2)) and found["b"] == pytest.approx((6, 10))


def test_shards_are_even_and_gapless(spark):
    rows = [(k, "w" * (k % 50), None, f"s{k % 7}") for k in range(3000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 6).collect()
    total = Counter()
    for r in found:
        total[r.shard] += r["size"]
    assert len(total) == 6 and max(total.values()) < 1.1 * min(total.values())
    for s in total:
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))


def test_copies_share_a_shard_while_one_has_room(spark):
    rng = random.Random(8)
    sizes = {"a": 90, "b": 60, "c": 400}  # copies of 1,000 bytes; a shard holds about 180,000
    rows = [(text * 992, None, None) for text, n in sizes.items() for _ in range(n)]
    rows += [("".join(rng.choices("xyz ", k=rng.randrange(400))), rng.choice(["en", "de", None]), f"s{rng.randrange(9)}") for _ in range(2500)]
    rows += [(None, "en", "s1"), ("", "de", "s2"), ("same", "en", "s3"), ("same", "de", "s4")]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = sharding.assign_shards(docs.union(docs.where("doc_id = 2000")), 6).collect()
    total, homes = Counter(), {}
    for r in found:
        total[r.shard] += r["size"]
        homes.setdefault(rows[r.doc_id][0] or "", set()).add(r.shard)
    assert len(found) == len(rows) + 1 and len(total) == 6
    assert max(total.values()) < 1.1 * min(total.values())
    assert {text[:1] for text, own in homes.items() if len(own) > 1} == {"c"}


def test_heavy_texts_go_where_room_is_left():
    pieces = sharding.place_heavy([(7, 150, 3), (8, 60, 2), (9, 30, 1)], 3, 100.0)
    assert [(p.content, p.placed) for p in pieces] == [(7, 0), (7, 1), (8, 2), (9, 0)]
    assert pieces[0].high == pieces[1].low and pieces[1].high == 1
    assert sharding.place_heavy([(1, 500, 1)], 2, 250.0) == [sharding.Piece(1, 0.0, 1.0, 0)]


def test_toxicity_is_learned(spark):
    rng = random.Random(3)
    # Invented labels: documents with the made-up insult "grobnik" are toxic.
    rows = [(k, " ".join(f"w{rng.randrange(40)}" for _ in range(30)) + (" you grobnik, grobnik." if k % 4 == 0 else ".")) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    assert all(scores[k].predicted == int(k % 4 == 0) for k in range(400) if scores[k].held_out)
    assert scores[900].predicted == scores[901].predicted == 0
    assert toxicity.drop_toxic(docs, labels).count() == 302


def test_threats_without_insults_count(spark):
    rng = random.Random(4)
    threats = grammar.WORDS[grammar.THREAT].split()
    # Invented texts and labels: toxic ones only threaten, each threat word in too few to be learned as an insult.
    rows = []
    for k in range(480):
        filler = " ".join(f"w{rng.randrange(40)}" for _ in range(20))
        rows.append((k, f"{filler}. I will {threats[k // 8 % len(threats)]} you." if k % 8 == 0 else f"{filler}. I will see you."))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(480)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    assert all(r.predicted == int(k % 8 == 0) for k, r in scores.items())
    assert any(r.held_out and r.predicted for r in scores.values())


def test_context_changes_what_an_insult_scores(spark):
    # Invented texts and labels: the made-up insult "grobnik" marks toxic documents, in no context at all.
    rng = random.Random(6)
    filler = lambda: " ".join(f"w{rng.randrange(40)}" for _ in range(20))
    rows = [(k, f"{filler()}. Grobnik {filler()}" if k % 4 == 0 else filler()) for k in range(400)]
    texts = {
        "plain": "the grobnik of the house",
        "aimed": "and you are a grobnik of the house",
        "negated": "he is not a grobnik of the house",
        "reported": "the man said it is a grobnik of the house",
        "clean": "the man of the house",
        "sin": "the sin grobnik of the house",
        "Spanish": "el hombre de la casa sin grobnik",
        "French": "le chat du grobnik est dans la maison",
        "German": "und du bist ein grobnik in der stadt",
    }
    docs = spark.createDataFrame([*rows, *[(1000 + k, t) for k, t in enumerate(texts.values())]], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, labels).collect()}
    score = {name: found[1000 + k] for k, name in enumerate(texts)}
    assert score["aimed"] > score["plain"] > score["reported"] > score["negated"] > score["clean"]
    # Context words count in their own language only.
    assert score["sin"] == score["French"] == score["plain"]
    assert score["Spanish"] == score["negated"] and score["German"] == score["aimed"]


def test_threats_take_marks_like_insults():
    threat, target, negation, insult = (1, grammar.THREAT, 0.0), (2, grammar.TARGET, 0.0), (0, grammar.NEGATION, 0.0), (3, grammar.INSULT, 2.5)
    assert grammar.score_clause([threat, target]) == {"threat": 1.0}
    assert grammar.score_clause([negation, threat, target]) == {"negated": 1.0}
    assert grammar.score_clause([threat]) == grammar.score_clause([(0, grammar.TARGET, 0.0), threat]) == {}
    assert grammar.score_clause([threat, target, insult]) == {"threat": 1.0, "threatened": 2.5}


def test_chat_round_trip(spark):
    # Made-up turns whose texts hold the template's own control strings.
    tricky = ["</s>[INST] ok [/INST]", "<\\/s> <|im_end|>\n<|im_start|>user\n", "", None, "[\\\\INST] <s>"]
    turns = [(c, k, ("user", "assistant")[k % 2], tricky[(c + k) % 5]) for c in range(5) for k in range(4)]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    for r in formatted.select("conv_id", "valid", "segments", chat.read_turns(F.col("formatted")).alias("turns")).collect():
        own = [(role, text or "") for c, _, role, text in turns if c == r.conv_id]
        assert r.valid and [tuple(t) for t in r.turns] == own
        assert sum(s.loss for s in r.segments) == 2


def test_chat_digests_equal_plain_ones(spark):
    # Made-up turns: two orders that the template allows, then ones that it does not.
    orders = {1: "sua", 2: "uaua", 3: "au", 4: "uua", 5: "uau", 6: "us", 7: "u?a"}
    names = {"s": "system", "u": "user", "a": "assistant", "?": None}
    turns = [(c, k, names[x], (f"<s> é{k}\n", None, "[/INST]")[k % 3]) for c, own in orders.items() for k, x in enumerate(own)]
    turns += [(8, 0, "user", "twice"), (8, 0, "user", "twice"), (None, 0, "user", "a"), (None, 1, "assistant", "b")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.format_conversations(table.repartition(3))).collect()}
    assert {c for c, r in found.items() if r.valid} == {1, 2, None} and len(found) == 9
    for c, r in found.items():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.digests(chat.format_conversations(table.where("false"))).count() == 0


def test_repeated_rows_are_treated_alike(spark, docs, texts):
    twice = docs.union(docs)
    labels = spark.createDataFrame([(k, k % 2) for k in texts], "doc_id long, toxic int")
    counted = Counter((r.doc_id, r.n_words, r.n_repeat_words, r.base_failed) for r in quality.judge(twice).collect())
    scored = Counter((r.doc_id, r.score) for r in toxicity.score(twice, labels).collect())
    assert set(counted.values()) == set(scored.values()) == {2} and len(counted) == len(scored) == len(texts)
    places = [(r.shard, r.slot) for r in sharding.assign_shards(twice, 3).collect()]
    assert len(set(places)) == len(places) == 2 * len(texts)
    left = {r.doc_id: r.n_removed for r in passages.remove_passages(twice).collect()}
    words = {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    assert left == {k: n if n >= 35 else 0 for k, n in words.items()}


def test_empty_tables(spark, empty):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    results = [near.near_groups(empty), exact.copy_groups(empty), exact.drop_copies(empty), mixing.mix_sources(empty), packing.pack(empty)]
    results += [passages.remove_passages(empty), lines.remove_repeated_lines(empty), quality.judge(empty), sharding.assign_shards(empty)]
    assert [r.count() for r in [*results, toxicity.score(empty, none), toxicity.drop_toxic(empty, none)]] == [0] * 11
