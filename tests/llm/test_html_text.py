"""Main texts of small pages made up for the test."""

import time

from stratalog.llm.html_text import main_text

PROSE = "The river rose again, as it had every spring, and the town moved its boats to higher ground. " * 4


def paragraphs(*names):
    return "".join(f"<p>{PROSE}{n}</p>" for n in names)


def ends(page):
    return [line.rsplit(" ", 1)[-1] for line in main_text(page).split("\n")]


def test_article_in_two_nested_containers_is_whole():
    parts = [f"<div><div>{paragraphs(*x)}</div></div>" for x in (("a", "b"), ("c", "d"))]
    assert ends(f"<body><ul><li><a href=/>Home</a></ul><div>{''.join(parts)}</div></body>") == ["a", "b", "c", "d"]


def test_bare_text_beside_the_best_container_stays():
    assert ends(f"<body><div>Opening words first <div>{paragraphs('a', 'b')}</div> closing words last</div></body>") == ["first", "a", "b", "last"]


def test_comments_and_teasers_are_left_out():
    comments = f"<section id=reader-responses><p>{PROSE}no</p></section>"
    nested = f"<article><p>{PROSE}no</p></article>"
    teaser = "<article><h2><a href=/x>Another story</a></h2><p>Short words on it.</p></article>"
    page = f"<body><article>{paragraphs('a', 'b', 'c')}{nested}</article>{teaser}{comments}</body>"
    assert ends(page) == ["a", "b", "c"]


def test_article_within_a_wrapping_article_stays():
    assert ends(f"<body><article><article>{paragraphs('a', 'b')}</article></article></body>") == ["a", "b"]


def test_unclosed_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        main_text("<p>x" + "<b>y</i>" * n)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 10 * seconds(10_000)
