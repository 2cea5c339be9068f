import hashlib
import heapq
import random
import re

from depotlens.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, mark string, name int"
LEGAL = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Least cost, then least letters, of all edits, by searching them in that order."""
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, letters, at, out = heapq.heappop(queue)
        roles = "".join(role[0] for role, _ in out)
        if at == len(rows) and LEGAL.fullmatch(roles):
            return cost, letters, "\n".join(f"{role}:{text}" for role, text in out)
        # What matters of the messages so far is their last role.
        if (at, roles[-1:], len(roles) > 1 or roles == "u") in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add((at, roles[-1:], len(roles) > 1 or roles == "u"))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, letters + "I", at, (*out, (new, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(queue, (cost + more, letters + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, letters + "R", at + 1, (*out, (new, text))))


def expected(rows):
    """All columns, from every possible sequence of edits."""
    out = []
    for conv in {r[0] for r in rows}:
        own = [(turn, role or " ", " " if text is None else text) for c, turn, role, text, *_ in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r))
        seen, marked = set(), []
        for _, role, text in own:
            words = text.strip(" \t\n\x0b\f\r")
            fault = ("blank" if not words else "duplicate" if (role, text) in seen
                     else "truncated" if words[-1] not in ".!?" else "")
            seen.add((role, text))
            marked.append((role, text, fault))
        turns = {turn for turn, *_ in own if turn is not None}
        faults = [sum(f == kind for *_, f in marked) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, letters, text = cheapest(marked)
        out.append((conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, illegal, cost, letters,
                    hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted(map(tuple, conversation_repair.repair_conversations(df).collect()), key=str)


def test_damaged_conversations_match_a_search_of_all_edits(spark):
    """Made-up chats with every fault, missing and repeated turn numbers, unknown and missing roles."""
    chance, rows = random.Random(3), []
    for conv in range(250):
        for turn in range(chance.choice([1, 2, 3, 5, 8])):
            role = chance.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            text = chance.choice(["Yes.", "Why?", "Go on", "", " \n", None, "Été!  \n", f"Answer {turn}.", "dots...", "x."])
            rows.append((conv, chance.choice([turn, turn, turn + 4, None]), role, text, "clash", 1))
            if chance.random() < 0.1:
                rows.append(rows[-1])
    rows += [(None, 1, "user", "No id.", "", 0), (-5, None, None, None, "", 0)]
    assert result(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected(rows)


def test_long_conversation_is_the_sum_of_its_parts(spark):
    """Each made-up part needs the same edits, so the whole needs them again and again."""
    parts = 4000
    rows = [(1, 3 * k + j, role, f"{k} {j}.") for k in range(parts) for j, role in enumerate(["user", "assistant", "user"])]
    found, = conversation_repair.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (found.cost, found.audit, found.gaps, found.illegal) == (2 * parts, "KKKI" * parts, 0, parts - 1)


def test_empty_table(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == []
