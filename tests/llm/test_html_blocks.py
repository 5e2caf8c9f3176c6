import time

from partwise.llm.block_labeller import vectors
from partwise.llm.html_blocks import PAGE, blocks_of, place


def test_blocks_carry_the_elements_around_them():
    page = "top<ul class='menu top'><li><a href=x>one</a><li>two</ul><p>three<p>four &amp; <b>five</b></div></p>end"
    found = [(b.text, [x[0] for x in b.path], b.linked) for b in blocks_of(page)]
    assert found == [("top", [], 0), ("one", ["ul", "li", "a"], 1), ("two", ["ul", "li"], 0), ("three", ["p"], 0), ("four & five", ["p"], 0), ("end", [], 0)]
    assert blocks_of(page)[1].path[0] == ("ul", ".menu", ".top")
    assert blocks_of(None) == blocks_of("") == [] and place(()) is PAGE


def test_one_place_has_one_vector_however_it_was_reached():
    (parsed,) = blocks_of("<div class='a b'><div class=a><p id=b>word")
    (made,) = blocks_of("word")
    made.inside = place(parsed.path)
    assert (vectors([parsed]) == vectors([made])).all()


def test_open_tags_cost_no_more_than_closed_ones():
    # made up: every paragraph leaves an element open, so the last one lies in 40,000 of them
    def seconds(page):
        start = time.process_time()
        assert len(vectors(blocks_of(page))) == 40_000
        return time.process_time() - start

    assert seconds("<font><p>word " * 40_000) < 10 * seconds("<font><p>word</p></font>" * 40_000) + 1
