import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from domusight.llm import token_alignment
from tests.llm.rows import documents, odd_documents, prose

TEXTS = {
    1: prose(1), 2: prose(1), 3: None, 4: "", 5: " ", 6: "two  spaces\tand\r\ntabs \t mixed\n\n \n lines ", 7: "\nstarts with a break\n",
    8: "l'été où 漢字 🙂 é don't 3.14 <|endoftext|></s><unk>", 9: "a piece mark ▁ is lost", 10: "wide\xa0 space 　 here\xa0", 11: "\0 and\x85 \x1c odd",
    12: "x", 13: "\t\t \tb a\t \tb", 14: "----- ===== 10000000 zzzzzzzzzzzzzzzzzz", 15: prose(3, 40),
}


def slow_alignment(texts):
    """Tokenize whole texts and compare all ends of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = token_alignment._byte_of_character()
    found, links = {}, {}
    for doc_id, text in texts.items():
        if not text:
            continue
        tokens = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        if not b"".join(t for _, t in tokens) == b"".join(t for _, t in pieces) == (" " + text).encode():
            continue
        ends = [dict(zip(np.cumsum([len(t) for _, t in part]).tolist(), range(len(part)))) for part in (tokens, pieces)]
        cuts = sorted(ends[0].keys() & ends[1].keys())
        links[doc_id] = [(tokens[ends[0][c]][0], pieces[ends[1][c]][0]) for c in cuts]
        groups, at = [], [0, 0]
        for c in cuts:
            groups.append("|".join(",".join(str(i) for i, _ in part[s:e[c] + 1]) for part, s, e in zip((tokens, pieces), at, ends)))
            at = [ends[0][c] + 1, ends[1][c] + 1]
        found[doc_id] = [len(tokens), len(pieces), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest()]
    counts = Counter(link for held in links.values() for link in held)
    most = {}
    for (_, piece), n in counts.items():
        most[piece] = max(n, most.get(piece, 0))
    return {
        doc_id: (*found[doc_id][:3], found[doc_id][2], sum(counts[x] == most[x[1]] for x in links[doc_id]), sum(counts[x] for x in links[doc_id]), found[doc_id][3])
        if doc_id in found else (0, 0, 0, 0, 0, 0, "") for doc_id in texts
    }


def test_matches_slow_model(spark, tmp_path):
    documents(spark, TEXTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = token_alignment.token_alignment_job(spark, str(tmp_path)).collect()
    want = slow_alignment(TEXTS)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want
    assert want[9] == (0, 0, 0, 0, 0, 0, "") and want[6][0] and want[13][0]


def test_links_of_a_small_case():
    # Tokens ab|cde|f against pieces a|bcd|e|f.
    ends = np.array([2, 5, 6]), np.array([1, 4, 5, 6])
    found = token_alignment.align(*ends)
    assert list(zip(*(x.tolist() for x in token_alignment.overlaps(*ends)))) == [(0, 0, 1), (0, 1, 1), (1, 1, 2), (1, 2, 1), (2, 3, 1)]
    assert list(zip(*(x.tolist() for x in found.same_end))) == [(1, 2), (2, 3)]
    assert list(zip(*(x.tolist() for x in found.same_group()))) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (2, 3)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert token_alignment.align_tokens(docs).count() == docs.count()
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0
