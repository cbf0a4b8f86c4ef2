"""Token ids of whole texts equal those of the tokenizer itself, however words are grouped."""

import os
from array import array

from tokenizers import Tokenizer

from ledgerline.llm.tokens import token_bytes


def test_ids_equal_the_tokenizers():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    many = " ".join(chr(97 + k % 26) + chr(97 + k // 26) * 3 for k in range(130))
    texts = [None, "", " \n\t", many, "; a;b ; ;; don't STOP, é é ß;", "naïve word 你好 x" * 40, many]
    expected = [array("I", [*whole.encode(t or "", add_special_tokens=False).ids, 1]).tobytes() for t in texts]
    assert list(token_bytes(texts, path, 1)) == expected
    assert list(token_bytes(texts, path, 1, at_once=1)) == expected
