"""Plain-Python statement of the conversation-line rules, used as the
expected value in tests."""

import json


def classify_line(line: str):
    s = line.strip()
    if s == "":
        return "blank", None
    try:
        v = json.loads(s)
    except ValueError:
        return "bad_json", None
    if isinstance(v, list):
        msgs = v
    elif isinstance(v, dict) and isinstance(v.get("messages"), list):
        msgs = v["messages"]
    else:
        return "bad_shape", None
    body = msgs
    if msgs and isinstance(msgs[0], dict) and msgs[0].get("role") == "system":
        body = msgs[1:]
    if len(body) < 2:
        return "too_short", None
    for i, m in enumerate(body):
        want = "user" if i % 2 == 0 else "assistant"
        if not isinstance(m, dict) or m.get("role") != want:
            return "bad_role", None
    out = []
    for m in msgs:
        c = m.get("content")
        if isinstance(c, str) and c.strip() != "":
            out.append((m["role"], [("text", c)]))
        elif (m.get("role") == "assistant" and isinstance(c, list)
              and all(isinstance(p, dict) and p.get("type") in ("text", "python", "python_output")
                      and isinstance(p.get("text"), str) for p in c)):
            out.append((m["role"], [(p["type"], p["text"]) for p in c]))
        else:
            return "bad_content", None
    return "ok", out
