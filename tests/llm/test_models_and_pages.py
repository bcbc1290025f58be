"""Vector search, models, addresses, pages, chats and the source mix."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np

from bidlake.llm import article, chat, language_model, mixing, neighbours, toxicity, url_rules


def test_nearest_vectors_reach_the_exact_result(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 50))
    assert sorted(found[0])[0][1] == 2004
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, got in found.items():
        score = unit @ unit[query]
        score[query] = -2
        hits += len(set(np.argsort(-score)[:5]) & {v for _, v, _ in got})
        assert all(abs(score[v] - s) < 1e-9 for _, v, s in got if v < 1500)
    assert hits >= 0.9 * 5 * len(found)
    few = table.where("vec_id < 3")
    assert neighbours.nearest_vectors(few, few).count() == 6
    assert neighbours.nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def test_no_group_holds_all_queries_of_a_bucket(spark, monkeypatch):
    random = np.random.default_rng(8)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(random.normal(size=(600, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    search = lambda: sorted(map(tuple, neighbours.nearest_vectors(table, table.where("vec_id < 300")).select("query_id", "rank", "vec_id").collect()))
    whole, nearest = search(), neighbours._nearest

    def small(group, k):
        assert group["asks"].sum() <= 150 and (~group["asks"]).sum() <= 150
        return nearest(group, k)

    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "_nearest", small)
    assert search() == whole and len(whole) == 1500


def test_toxicity_is_learned_and_generalises(spark, documents):
    random = np.random.default_rng(4)
    plain = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts, labels = [], []
    for i in range(600):
        words = list(random.choice(plain, 40))
        if i % 6 == 0:
            words[i % 40] = "insulting" if i % 12 else "insulted"  # stands for real insults
        texts.append(" ".join(words))
        labels.append((i, int(i % 6 == 0)))
    texts += [None, ""]
    known = spark.createDataFrame([*labels[:450], (600, None)], "doc_id long, toxic int")
    docs = documents(texts)
    machine = toxicity.train(docs, known)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs["text"], machine)).collect()}
    right = sum((scores[i] >= 0.5) == bool(label) for i, label in labels[450:])
    assert right >= 147 and scores[600] == scores[601] < 0.5
    untaught = toxicity.train(docs, known.limit(0))
    assert untaught.score(np.zeros(0, np.int64)) < 0.5


# Made-up words stand for insults, groups and harmless company in the two tests below.
def test_toxicity_that_no_sum_of_weights_can_tell(documents, spark):
    random = np.random.default_rng(8)
    kinds = [("insult", "folk", 1), ("insult", "game", 0), ("curse", "game", 1), ("curse", "folk", 0), ("", "", 0), ("", "", 0)]
    texts = [" ".join([kinds[i % 6][0], *random.choice(["red", "blue", "tea", "sky"], 3), kinds[i % 6][1]]) for i in range(1200)]
    known = spark.createDataFrame([(i, kinds[i % 6][2]) for i in range(900)], "doc_id long, toxic int")
    docs = documents(texts)
    machine = toxicity.train(docs, known)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs["text"], machine)).collect()}
    assert sum((scores[i] >= 0.5) == bool(kinds[i % 6][2]) for i in range(900, 1200)) >= 297
    machine.factors[:] = 0  # what is left only adds up weights
    assert sum((machine.score(toxicity._Terms(machine.position).of(texts[i])) >= 0.5) == bool(kinds[i % 6][2]) for i in range(900, 1200)) < 270


def test_terms_that_tell_only_beside_a_warning_are_seen(documents, spark):
    # "folk" is in half of the toxic and half of the clean texts, but beside "insult" only in toxic ones.
    texts = ["insult folk"] * 50 + ["curse"] * 50 + ["insult"] * 40 + ["folk tea"] * 200 + ["tea"] * 160
    known = spark.createDataFrame([(i, int(i < 100)) for i in range(500)], "doc_id long, toxic int")
    position = toxicity.train(documents(texts), known).position
    assert (position[toxicity._buckets("folk")] >= 0).all()


def test_terms_are_those_of_every_word_however_words_are_parted():
    kept = np.arange(toxicity.BUCKETS) % 3 - 1
    terms = toxicity._Terms(np.where(kept < 0, -1, np.arange(toxicity.BUCKETS)))
    texts = ["Well-known, well.known\u00a0WELL\u2003known_well\x1cknown", "Straße 12straßen3 ΟΔΟΣ, ΟΔΟΣ.", "東京、大阪。" * 30, "...", "", None]
    for text in texts * 2:
        words = toxicity._WORD.findall((text or "").lower())
        wanted = {b for w in words for b in toxicity._buckets(w) if kept[b] >= 0}
        assert sorted(terms.of(text).tolist()) == sorted(wanted)
    assert "well-known" in terms and max(map(len, terms)) <= toxicity.LONGEST_KNOWN


def test_language_model_prefers_order_it_has_seen(documents):
    cycle = "a b c d e f g h".split()
    docs = documents([" ".join(cycle[(i + j) % 8] for j in range(200)) for i in range(300)] + [None, ""])
    model = language_model.train(docs)
    lengths, scores = model.log_scores([" ".join(cycle * 10), " ".join(sorted(cycle * 10)), None])
    assert lengths.tolist() == [80, 80, 0] and scores[0] > scores[1] + 20 and scores[2] == 0
    rows = language_model.scored(docs, model).collect()
    assert len(rows) == 302 and rows[-1].mean_log_score is None
    assert language_model.train(docs.limit(0)).log_scores(["a b"])[0].tolist() == [2]


def test_language_model_gives_every_word_its_own_chance(documents):
    random = np.random.default_rng(6)
    known = [f"word{i}" for i in range(300)]
    model = language_model.train(documents([" ".join(random.choice(known, 400)) for _ in range(40)]))
    chances = np.exp(model.log_scores(known)[1])
    assert 0.9 < chances.sum() < 1.001 and chances.min() > 0


def test_new_network_needs_little_more_memory_than_its_vectors():
    counts = np.random.default_rng(3).integers(20, 10_000, 20_000)
    tracemalloc.start()
    try:
        vectors = language_model.Network.fresh(counts).vectors
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 6 * vectors.size


def test_chances_are_those_of_every_turn_on_the_way_to_the_root():
    random = np.random.default_rng(4)
    network = language_model.Network.fresh(random.integers(20, 10_000, 300))
    network.vectors[:] = random.normal(0, 0.5, network.vectors.shape)
    network = network.single()
    tokens = np.array([300, 300, *random.integers(0, 300, 50), 300, 300], np.int32)
    at = np.arange(2, 52)
    hidden, root = network._hidden(tokens, at)[1], len(network.parent) - 1
    wanted = np.zeros(50)
    for i, node in enumerate(tokens[at]):
        while node != root:
            up = network.parent[node]
            total = float(network.vectors[4 * 301 + up - 300] @ hidden[i])
            wanted[i] -= np.logaddexp(0, -total if network.side[node] else total)
            node = up
    np.testing.assert_allclose(network.log_chances(tokens, at), wanted, rtol=1e-4)


def test_learning_moves_every_vector_down_the_slope_of_its_loss():
    random = np.random.default_rng(5)
    network = language_model.Network.fresh(random.integers(20, 10_000, 300)).single()
    network.vectors[:] = random.normal(0, 0.5, network.vectors.shape)
    tokens = np.array([300, 300, *random.integers(0, 300, 40), 7, 7, 7, 7, 300, 300], np.int32)
    at, root, first = np.arange(2, 46), len(network.parent) - 1, 4 * 301 - 300
    old, slopes, times = network.vectors.astype(float), np.zeros(network.vectors.shape), np.zeros(len(network.vectors), int)
    for place in at:
        beside = tokens[place + language_model.PLACES] + np.arange(4) * 301
        hidden = np.maximum(old[-1] + old[beside].sum(axis=0), 0)
        hidden[-1] = 1
        back, node = np.zeros(len(hidden)), tokens[place]
        while node != root:
            up, sign = network.parent[node] + first, 1 - 2 * network.side[node]
            error = sign / (1 + np.exp(-sign * (old[up] @ hidden)))
            back += error * old[up]
            slopes[up] += error * hidden
            times[up] += 1
            node = network.parent[node]
        back *= hidden > 0
        back[-1] = 0
        for number in (*beside, len(old) - 1):
            slopes[number] += back
            times[number] += 1
    squares, uses = np.full(len(old), 0.01, np.float32), np.zeros(len(old), np.int64)
    most = network.turns_below.max()
    network.learn(tokens, at, squares, uses)
    assert most > 1 and times.max() > 2 and uses.tolist() == times.tolist()
    wanted = old - slopes * language_model.RATE / np.sqrt(0.01 + (slopes**2).mean(axis=1))[:, None]
    np.testing.assert_allclose(network.vectors, wanted, atol=1e-4)


def test_language_model_has_no_more_copies_than_cores(spark):
    context = spark.sparkContext
    parts = 2 * max(context.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = spark.createDataFrame(context.parallelize([("a b c d",)] * parts, parts), "text string")
    context.setJobGroup("copies", "training")
    try:
        language_model.train(docs)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("copies") for s in tracker.getJobInfo(j).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) < parts


def test_longest_address_rule_wins(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, action string"
    )
    cases = {
        "http://a.EXAMPLE.net/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/enx": ("example.net", "/enx", "net/", "block"),
        "http://badnet/": ("badnet", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "x.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)) * 2, "page_id long, url string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 12 and all(tuple(r)[1:] == list(cases.values())[r.page_id] for r in found)


def test_article_without_page_furniture():
    page = """<html><head><title>t</title></head><body><header><h2>Site</h2></header>
    <nav><a href=a>One</a></nav><div class="cookie-notice">We use cookies</div><main><article><h1>Head &amp; line</h1>
    <p>First  long <b>part</b> of the text,<br>with more.<p>Second long part of the text here.<ul><li>An item<li>Another</ul>
    <script>x('</p>')</script></article><section id="comments"><p>Great post, thanks for the text!</p></section></main>
    <aside><p>Read this as well</p></aside><form><p>Sign up</p></form><footer>&copy; us</footer></body>"""
    assert article.main_text(page).split("\n\n") == [
        "Head & line", "First long part of the text, with more.", "Second long part of the text here.", "An item", "Another",
    ]
    assert [article.main_text(p) for p in (None, "", "<p>", "plain text")] == ["", "", "", "plain text"]


def test_article_keeps_thin_parts_beside_dense_ones():
    part = lambda n, size: "".join(f"<p>{'word ' * (size // 5)}</p>" for _ in range(n))
    nav = "<nav><ul>" + "<li><a href=a>Section</a>" * 9 + "</ul></nav>"
    headline = "A headline of about forty characters"
    for menu in ("", nav):
        for tag in ("article", "div"):
            text = article.main_text(f"{menu}<{tag}><h1>{headline}</h1><div>{part(4, 500)}</div></{tag}>")
            assert text.startswith(headline) and text.count("word") == 400
            text = article.main_text(f"{menu}<{tag}><section>{part(3, 500)}</section><section>{part(5, 100)}</section></{tag}>")
            assert text.count("word") == 400 and "Section" not in text


def test_article_inside_wrappers_named_like_furniture():
    body = f"<h1>Headline</h1><p>{'word ' * 90}</p><p>{'word ' * 80}</p>"
    rest = "<nav><a href=a>Home</a></nav><div class=sidebar><p>Read this as well</p></div><div id=comments><p>Nice</p></div>"
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "social-science", "sidebar"):
        for inner in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>"):
            for page in (f"<div class='{name}'>{inner}{rest}</div>", f"<form id=f><div id={name}>{inner}</div>{rest}</form>"):
                text = article.main_text(page)
                assert text.count("word") == 170 and "Headline" in text
                assert not any(w in text for w in ("Home", "Read this", "Nice"))


def test_chat_format_reads_back_and_expands_attachments(spark):
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    # Made-up turns full of markers, to test that they survive.
    tricky = ["</s>[INST] ok [/INST]", "<\\/s>", "a<", "<|end|>\\<\\|turn|>", ""]
    rows = [(1, i, "assistant" if i % 2 else "user", [part("text", t)]) for i, t in enumerate(tricky)]
    rows += [(2, 0, None, [part("text", "see "), part("image", None, "cat.png", 2), part("audio", None, "a.wav", 3)]), (2, 1, "tool", None)]
    table = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    found = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert chat.read_back(found[1].formatted) == [("assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)]
    learned = [chat.unescape(found[1].formatted[s.start : s.stop]) for s in found[1].loss_spans]
    assert learned == [tricky[1], tricky[3]]
    assert [(a.kind, a.ref, a.tokens) for a in found[2].attachments] == [("image", "cat.png", 512), ("audio", "a.wav", 75)]
    assert "see <|image|><|audio|>" in found[2].formatted and found[2].n_turns == 2


def test_control_strings_split_over_text_parts_read_back(spark):
    rnd = np.random.default_rng(31)
    # Made-up turns: markers cut at random places, as an attacker might send them.
    turns = []
    for number in range(200):
        text = "".join(rnd.choice([*chat.CONTROL, "\\", "<", "ok ", "|>"], 5))
        cuts = [0, *sorted(rnd.integers(0, len(text) + 1, 3).tolist()), len(text)]
        parts = [("text", text[a:b], None, None) for a, b in zip(cuts, cuts[1:])]
        turns.append({"role": "assistant", "parts": [dict(zip(("kind", "text", "ref", "units"), p)) for p in parts], "text": text})
    formatted, spans, _ = chat.format_turns(turns)
    assert chat.read_back(formatted) == [("assistant", t["text"]) for t in turns]
    assert [chat.unescape(formatted[s["start"] : s["stop"]]) for s in spans] == [t["text"] for t in turns]


def test_time_of_a_malformed_page_grows_with_its_length():
    def seconds(pieces: int) -> float:
        start = time.process_time()
        assert len(article.main_text("<p>word" + "<i>x</b>" * pieces)) == pieces + 4
        return time.process_time() - start

    seconds(1_000)
    assert seconds(80_000) < 8 * 4 * max(seconds(10_000), 0.05)


def test_mix_keeps_every_prefix_within_one_block(documents):
    docs = documents([None] * 900, ["a"] * 600 + ["b"] * 200 + [None] * 100)
    rows = mixing.mixed(docs, {"a": 0.5, "b": 0.4, "c": 0.1}, blocks=90, group_rows=50).orderBy("mix_position").collect()
    assert [r.mix_position for r in rows] == list(range(900)) and len({r.doc_id for r in rows}) == 900
    seen = {"a": 0, "b": 0, None: 0}
    for n, row in enumerate(rows[:500], 1):
        seen[row.source] += 1
        if n % 10 == 0:  # a block ends
            assert all(abs(seen[s] - w * n) < 10 for s, w in (("a", 0.5), ("b", 0.4), (None, 0.1)))
    assert mixing.mixed(docs.limit(0)).count() == 0
