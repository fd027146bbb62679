"""Formatted chat windows stay within their token budget, whatever the script."""

import os

from tokenizers import Tokenizer

from mediaspend.llm.chat import format_chat

# Made-up phrases for the test.
PHRASES = ["今天天气很好我们一起去公园散步", "今日はとても良い天気ですね", "วันนี้อากาศดีมาก", "сегодня очень хорошая погода",
           "ο καιρός είναι καλός", "오늘 날씨가 정말 좋네요", "😀🎉🚀", "the weather is very nice today ", "Straßenverkehrsordnung ", "4711 0815; "]


def test_windows_keep_their_budget_in_every_script(spark):
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", phrase * (1 + t % 4))
            for c, phrase in enumerate(PHRASES) for t in range(60)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    windows = format_chat(table, budget=1024, history_tokens=128, system_tokens=128).collect()
    assert {w.conv_id for w in windows} == set(range(len(PHRASES)))
    sizes = [len(tokenizer.encode(w.formatted, add_special_tokens=False).ids) for w in windows]
    assert max(sizes) <= 1024
