"""Chat templates that number their turns or meet hostile texts. All chat turns are made up for the tests."""

from __future__ import annotations

from exposurelab.llm import chat


def numbered(turns):
    return "".join(f"<{k}:{role}>{text.strip()}</{k}>" for k, (role, text) in enumerate(turns))


def user_first(turns):
    if turns and turns[0][0] != "user":
        raise ValueError("a conversation starts with its user")
    return numbered(turns)


def test_every_turn_is_located_in_long_numbered_chats():
    turns = [(("user", "assistant")[k % 2], f" turn {k % 7} ") for k in range(80)]
    for template in (numbered, user_first):
        done = chat.render(turns, template)
        assert not done.rewrites_history
        assert [done.text[a:b] for a, b in done.spans] == [text.strip() for _, text in turns]


def test_texts_that_look_like_the_marker():
    hostile = "".join(f"{k}" for k in range(3))
    turns = [("user", hostile + "yes"), ("assistant", "yes"), ("user", "3"), ("assistant", "" + hostile)]
    for template in (numbered, chat.instruction_template):
        done = chat.render(turns, template)
        assert [done.text[a:b] for a, b in done.spans] == [text for _, text in turns]


def test_spans_hold_where_history_is_rewritten():
    newest_first = lambda turns: "".join(f"[{role}] {text}\n" for role, text in reversed(turns))
    turns = [("user", "one"), ("assistant", "two"), ("user", "one")]
    done = chat.render(turns, newest_first)
    assert done.rewrites_history and [done.text[a:b] for a, b in done.spans] == ["one", "two", "one"]
