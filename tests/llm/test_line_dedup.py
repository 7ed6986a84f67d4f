import xxhash

from domusight.llm import line_dedup
from tests.llm.rows import documents, odd_documents, prose


def cleaned(spark, texts, **options):
    return {r.doc_id: r.text for r in line_dedup.remove_repeats(documents(spark, texts), **options).collect()}


def slow_repeats(texts, min_words):
    """Delete every run of pieces that an earlier document, or an earlier place, holds."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        lines = line_dedup.split_lines(texts[doc_id])
        real = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a in range(len(real)):
            n = 0
            for b in range(a, len(real)):
                n += len(lines[real[b]].split())
                if n >= min_words:
                    window = tuple(word for i in real[a:b + 1] for word in lines[i].split())
                    if window in seen:
                        gone.update(range(real[a], real[b] + 1))
                    seen.add(window)
        out[doc_id] = "".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_matches_slow_model(spark):
    shared, other = prose(90, 6), prose(91, 5, 3)
    tabbed, padded = prose(92, 1, 60).replace(" ", "\t", 30).replace(" ", "\xa0"), "Read" + " " * 30 + "more.\n"
    texts = {
        1: prose(1) + "\n" + shared, 2: shared + "\n" + prose(2), 3: prose(3)[:-1] + " " + shared + " " + prose(4),
        4: prose(5) + "\n" + other + "\n" + prose(6), 5: other, 6: prose(1), 7: "Same line again.\n" * 40, 8: "Same line again.\n" * 9 + prose(7),
        9: prose(8) + "\n" + tabbed, 10: tabbed + "\n" + prose(9), 11: prose(10) + "\n" + padded, 12: padded + prose(11),
    }
    found = cleaned(spark, texts)
    assert found == slow_repeats(texts, line_dedup.MIN_WORDS)
    assert found[1] == texts[1] and found[4] == texts[4]
    assert found[6] == "" and shared.split(".")[1] not in found[3]
    assert prose(4) in found[3]
    assert found[10] == prose(9) and found[12] == texts[12]


def test_copies_go_to_their_last_word(spark):
    text = " ".join(prose(k, 1, words) for k, words in enumerate((10, 10, 10, 4)))
    start = " ".join(prose(k, 1, words) for k, words in enumerate((4, 10, 10, 10), 10))
    found = cleaned(spark, {1: text, 2: text, 3: prose(20) + "\n" + text + "\n" + prose(21), 4: start, 5: prose(22) + "\n" + start})
    assert found == {1: text, 2: "", 3: prose(20) + "\n" + prose(21), 4: start, 5: prose(22) + "\n"}


def test_passages_inside_sentences(spark):
    def words(seed, n):
        return prose(seed, 1, n)[:-1]

    shared = words(30, 70)
    texts = {1: f"{words(31, 20)} {shared} {words(32, 20)}", 2: f"{words(33, 33)} {shared} {words(34, 9)}", 3: shared}
    found = cleaned(spark, texts)
    assert found[1] == texts[1]
    assert found[2].startswith(words(33, 33)) and found[2].endswith(words(34, 9))
    assert len(found[2].split()) <= 33 + 9 + 2 * line_dedup.CUT_WORDS
    assert len(found[3].split()) <= 2 * line_dedup.CUT_WORDS


def test_short_common_lines_stay(spark):
    texts = {k: prose(k) + "\nRead more here.\n" + prose(k + 50) for k in range(1, 20)}
    assert cleaned(spark, texts) == texts


def test_lines_join_to_the_text():
    for text in ("", "\n\n", "a. b?! c", "..\n x \n\n", prose(1), "é漢。字. 3.5"):
        assert "".join(line_dedup.split_lines(text)) == text


def test_words_are_hashed_at_once():
    # Made-up words of all lengths, between several kinds of white space.
    words = ["é漢𝒳abcdefgh"[k % 5:] * (k // 5) + end for k in range(25) for end in ("a", "b.", 'c?"', "»)", "!", "x.y")]
    text = "".join(word + " \xa0\t\u3000\n"[k % 5] for k, word in enumerate(words))
    closed = [word.rstrip("\"'”’»)]").endswith((".", "!", "?")) for word in words]
    assert line_dedup._Pieces([text, "", text]).hashes.tolist() == 2 * [xxhash.xxh64_intdigest(w) & ~1 | end for w, end in zip(words, closed)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    left = line_dedup.drop_repeats(docs)
    assert left.columns == docs.columns
    assert left.count() == docs.count()
    copies = documents(spark, {1: prose(1), 2: prose(1), 3: None, 4: ""})
    assert sorted(r.doc_id for r in line_dedup.drop_repeats(copies).collect()) == [1, 3, 4]
    assert line_dedup.drop_repeats(docs.limit(0)).count() == 0


def test_small_buckets_find_the_same(spark):
    """A line in the middle of most texts is a common piece; its surroundings are dealt over many buckets."""
    line = "\nWe use cookies to give you the best experience on this site, as told below.\n"
    texts = {k: prose(k) + line + prose(k + 100) for k in range(1, 60)} | {60: prose(7) + line + prose(107), 61: None, 62: " \n"}
    docs = documents(spark, texts)

    def runs(**options):
        return {r.doc: bytes(r.found) for r in line_dedup.repeated_runs(docs, **options).collect()}

    assert len(runs()) == 1
    assert runs(bucket_bytes=500) == runs()
