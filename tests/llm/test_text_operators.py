"""Near duplicates, benchmark passages, secrets, page texts and the two classifiers."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from partledger.llm import credentials, decontamination, html_text, language_id, simhash_dedup, toxicity
from partledger.llm.fm_index import FMIndex


def _words(draw, n, letters="abcdefgh"):
    return ["".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(n)]


def test_masks_leave_out_any_few_bits():
    masks = simhash_dedup.covering_masks(3)
    draw = random.Random(0)
    for _ in range(2000):
        differ = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(mask & differ == 0 for mask in masks)


def test_near_duplicate_groups_match_brute_force(documents, monkeypatch):
    draw = random.Random(3)
    base = _words(draw, 400)
    rows = [(i, " ".join(base[:k] + ["changed"] + base[k + 1:])) for i, k in enumerate(range(10, 400, 5))]
    rows += [(500 + i, " ".join(_words(draw, 30))) for i in range(40)] + [(900, None), (901, "  "), (None, ""), (902, "One"), (902, "oNE")]
    monkeypatch.setattr(simhash_dedup, "BLOCK", 8)
    found = simhash_dedup.near_duplicate_groups(documents(rows)).collect()
    prints = np.array([simhash_dedup.fingerprint(t) for _, t in rows], np.uint64)
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 3)) for p in prints]
    ids = [min(rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None) for g in group]
    key = str
    assert sorted(map(tuple, found), key=key) == sorted(
        ((r[0], f"{int(p):016x}", i) for r, p, i in zip(rows, prints, ids, strict=True)), key=key)
    assert simhash_dedup.near_duplicate_groups(documents([])).count() == 0


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(4)
    text = draw.integers(0, 5, 3000)
    text[-1] = 0
    phrases = draw.integers(1, 5, (200, 4))
    lengths = draw.integers(1, 5, 200)
    low, high = (index := FMIndex(text)).search(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high, strict=True):
        wanted = [i for i in range(len(text) - n + 1) if (text[i:i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(a, max(a, b)))) == wanted


def test_passages_match_brute_force_and_are_cut(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)  # several passes
    draw = random.Random(5)
    items = [(f"i{k}", " ".join(_words(draw, 30, "abcd"))) for k in range(8)] + [("short", "AB, cd"), (None, "nothing here too"), ("none", "?!"), ("null", None)]
    rows = []
    for k in range(60):
        own = " ".join(_words(draw, 12, "abcd"))
        rows.append((k, own if k % 3 else f"{own}. Überall {items[k % 8][1][20:110].upper()}; É {own}"))
    rows += [(100, None), (101, ""), (102, "ab cd"), (103, "ab cd"), (103, "x " * 200_000 + "ab-cd")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    marked = decontamination.find_passages(documents(rows), benchmark)
    found = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"]) for r in decontamination.contamination(marked).collect())
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = split.findall((text or "").lower())
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(name)
    expected = []
    for doc_id, text in rows:
        words = split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, names = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[tuple(words[i:i + n])]
        expected.append((doc_id, len(words), len(hit), len(names)))
    assert found == sorted(expected)
    cut = decontamination.cut_passages(marked)
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert 102 not in left and left[100] is None and left[101] == ""
    clean = {i for i, _, n, _ in expected if not n}
    assert all(left[i] == t for i, t in rows if i in clean)
    assert not decontamination.contamination(decontamination.find_passages(cut, benchmark)).where("contaminated").count()
    nothing = decontamination.contamination(decontamination.find_passages(documents(rows), benchmark.limit(0)))
    assert nothing.where("contaminated or n_words is null").count() == 0


def test_weak_parts_need_their_complements(documents):
    # Made-up credentials for this test.
    random_part = "Zx9" + "aB3" * 12
    rows = [(1, f"user: deploy, {random_part} at https://db.example.com/x"), (2, f"nothing but {random_part} here"), (3, "see https://db.example.com"),
            (4, "user: deploy" + " far" * 200 + random_part), (5, "é api_key = 'abcdef', token: abc AKIA" + "A1" * 8), (6, None), (6, ""), (7, "0a" * 12)]
    found = {(r["doc_id"], s["kind"]): rows[[i for i, _ in rows].index(r["doc_id"])][1][s["start"]:s["end"]]
             for r in credentials.find_credentials(documents(rows)).collect() for s in r["spans"]}
    assert found == {(1, "login"): "user: deploy", (1, "random"): random_part, (1, "address"): "https://db.example.com/x",
                     (5, "assign"): "api_key = 'abcdef", (5, "access"): "AKIA" + "A1" * 8, (7, "hex"): "0a" * 12}
    assert credentials.find_credentials(documents([])).count() == 0


def test_parts_in_an_environment_file_are_linked(documents):
    # Made-up credentials for this test.
    secret = "wJa1rXUt" * 5
    rows = [(1, f"AWS_ACCESS_KEY_ID=AKIA{'B2' * 8}\nAWS_SECRET_ACCESS_KEY={secret}\n"),
            (2, "DB_USER=deploy\nDB_PASSWORD=made-up-1\nDATABASE_URL=postgres://db.internal/main\n"),
            (3, "SMTP_USERNAME=mailer\nSMTP_PASSWORD=made-up-2\n"), (4, f"APP_USER={secret}\n"), (5, "DB_URL=postgres://db.internal/main")]
    found = {(r["doc_id"], s["kind"]): dict(rows)[r["doc_id"]][s["start"]:s["end"]]
             for r in credentials.find_credentials(documents(rows)).collect() for s in r["spans"]}
    assert found == {(1, "access"): "AKIA" + "B2" * 8, (1, "random"): secret, (2, "login"): "USER=deploy", (2, "assign"): "PASSWORD=made-up-1",
                     (2, "address"): "postgres://db.internal/main", (3, "login"): "USERNAME=mailer", (3, "assign"): "PASSWORD=made-up-2"}


def test_parts_of_a_very_long_text_are_found(documents):
    # Made-up credentials for this test.
    line = "user: deploy password: made-up-1 https://db.example.com/x\n"
    spans = credentials.find_credentials(documents([(1, line * 40_000)])).selectExpr("explode(spans) s").groupBy("s.kind").count().collect()
    assert {r["kind"]: r["count"] for r in spans} == {"login": 40_000, "assign": 40_000, "address": 40_000}


def test_template_text_is_left_out_and_articles_are_whole(spark):
    page = ("<html><head><title>t</title></head><body><div class=top>Welcome to us</div><nav>menu</nav><div><p>Own text {0} &amp; more"
            "<p>second{0}&nbsp; <b>bold{0}</b></div><div id='comments'>me too</div><footer>f</footer>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] * 2
    rows += [(90, "http://b.example/", "<article><h1>T</h1>one<br>line<script>var x='<p>'</script><aside>no</aside></article>outside"),
             (91, None, None), (92, "b", ""), (93, None, "plain <"), (94, None, "<div>" * 3000 + "deep")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text", "'y' as host", "1 as template")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(table).collect()}
    assert all(found[i] == f"Own text {i} & more\nsecond{i} bold{i}" for i in range(8))
    assert [found[i] for i in (90, 91, 92, 93, 94)] == ["T\none line", "", "", "plain <", "deep"]
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_template_boxes_inside_an_article_are_left_out(spark):
    # Pages made up for this test: notices, adverts and comments recur around and inside the articles of a host.
    around = ("<main><div class='cookie-banner'><p>We use cookies</p></div><article><h1>Title {0}</h1><div class='body'><p>Own text {0}</p>"
              "<p>A paragraph that all articles share</p></div><div class='ad-slot'>Buy now</div></article>"
              "<section class='related-posts'><h2>Read on</h2><a href='/{1}'>Title {1}</a></section></main>")
    inside = ("<article><p>Own text {0}</p><p>Shared</p><section id='comments'><h2>Comments</h2><div class='comment'>I agree {0} times</div></section>"
              "<div class='share-bar'>Share</div></article>")
    copies = "<article><h1>Copy {0}</h1><div><p>The same text</p></div></article><div>{0}</div>"
    rows = [(100 * k + i, f"http://{k}.example/{i}", page.format(i, i + 1)) for k, page in enumerate((around, inside, copies)) for i in range(7)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(7):
        assert found[i] == f"Title {i}\nOwn text {i}\nA paragraph that all articles share"
        assert found[100 + i] == f"Own text {i}\nShared"
        assert found[200 + i] == f"Copy {i}\nThe same text"


def test_articles_survive_the_names_around_them():
    for wrapper in ('<div class="site has-sidebar">', '<div class="no-sidebar">', "<form action='/'>", '<div class="widget">', "<main><form>"):
        assert html_text.main_text(f"{wrapper}<nav>menu</nav><article>Own text<form>name</form></article>") == "Own text"
    inside = '<article><h2 id="social-impact">Impact</h2><section id="related-work">Others</section><p class="related-work">More</p>'
    assert html_text.main_text(inside + '<div class="comments"><article>me too</article></div></article>') == "Impact\nOthers\nMore"
    assert html_text.main_text("<aside><article>teaser</article></aside><article>a<svg/>b <svg viewBox='0 0 1 1' />c<svg><text>no</text></svg></article>") == "ab c"


def test_unseen_spellings_of_insults_are_found(spark, documents):
    draw = random.Random(6)
    # Made-up insults: stems with endings, some of which only the held-out texts have.
    def text(toxic, ending):
        words = _words(draw, 150)
        if toxic:
            words[draw.randrange(150)] = "zorquin" + ending
        return " ".join(words)

    rows = [(i, text(i % 2, draw.choice(["", "ik", "ov", "esh"]))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(9999, 1)], "doc_id long, toxic int")
    model = toxicity.train_on(documents(rows), labels)
    held = [(i, text(i % 2, draw.choice(["um", "zorquin", "'s", "atti"]))) for i in range(200)] + [(500, None), (501, ""), (502, "...")]
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_documents(documents(held), model).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(200)) >= 190
    assert scores[500] == scores[501] == scores[502] == 0
    alone = toxicity.train_on(documents(rows), labels.where("toxic = 0"))
    assert toxicity.score_documents(documents(held), alone).where("toxicity >= 0.5").count() == 0


def test_languages_of_unseen_texts(documents):
    draw = random.Random(7)
    kinds = {"aa": "abcdefg", "bb": "hijklmn", "cc": "öäüßabc"}
    texts = [(" ".join(_words(draw, draw.randint(3, 300), letters)), lang) for lang, letters in kinds.items() for _ in range(120)]
    network = language_id.train([t.encode()[:256] for t, _ in texts[::2]], [lang for _, lang in texts[::2]])
    rows = [(i, t) for i, (t, _) in enumerate(texts)] + [(900, None), (901, "12 + 3"), (902, ""), (903, "h"), (904, "x²"), (905, "² ½ _")]
    found = {r["doc_id"]: r for r in language_id.name_languages(documents(rows), network).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, (_, lang) in enumerate(texts)) >= 0.95 * len(texts)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 905)] == ["und"] * 4 and found[903]["lang_pred"] in kinds
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.name_languages(documents(rows), None).where("lang_pred <> 'und'").count() == 0


def test_table_look_ups_equal_the_convolution():
    network = language_id.train([b"some text", b"ein anderer Text"] * 20, ["a", "b"] * 20, epochs=1)
    window = language_id.SYMBOLS[np.frombuffer(b"a short window of text, " * 10, np.uint8)][None]
    wanted = np.concatenate([np.max([sum(f[j][window[0, i + j]] for j in range(len(f))) for i in range(window.shape[1] - len(f) + 1)], axis=0)
                             for f in network.filters]) + network.filter_bias
    assert np.allclose(network.features(window)[0], np.maximum(wanted, 0), atol=1e-4)
    assert network.score(pa.array(["x" * 1000, None])).shape == (2, 2)
