"""White space is what Unicode says it is, not what Python says."""

from telemetra.llm.pieces import IRREGULAR, PIECES

SPACES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def test_white_space():
    for code in range(0x3100):
        pieces = PIECES.findall(f"!{chr(code)}{chr(code)}!")
        alone = pieces[0] == "!" and pieces[1] == chr(code)
        if code in SPACES:
            assert alone or code == 32, code
            assert code in (10, 32) or IRREGULAR.search(f"a{chr(code)}b")
    assert PIECES.findall("!  !") == ["!", " ", " !"]
