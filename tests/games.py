"""Game catalogue used by the tests: (name, ply_count, cells, reason, fail_ply, plies_applied, ending).

Cells use '' for an empty cell and None for a NULL one.
"""


def s(text):
    return text.split()


CATALOGUE = [
    ("short", 4, s("e4 e5 Nf3 Nc6"), None, None, 4, None),
    ("mate", 7, s("e4 e5 Bc4 Nc6 Qh5 Nf6 Qxf7#"), None, None, 7, "checkmate"),
    ("mate_overstated", 200, s("e4 e5 Bc4 Nc6 Qh5 Nf6 Qxf7#"), None, None, 7, "checkmate"),
    ("illegal_first", 2, s("e5 e5"), "illegal_move", 1, 0, None),
    ("garbage", 2, s("e4 XYZ123"), "malformed_move", 2, 1, None),
    ("wrong_piece", 6, s("e4 e5 Qh5 Nc6 Bd5"), "illegal_move", 5, 4, None),
    ("empty_cell", 4, ["e4", "e5", "", "Nf6"], "missing_move", 3, 2, None),
    ("null_cell", 3, ["e4", None, "Nf3"], "missing_move", 2, 1, None),
    ("zero_plies", 0, [], None, None, 0, None),
    ("long", 49, s("e4 e5 Nf3 Nc6 Bb5 a6 Ba4 Nf6 O-O Be7 Re1 b5 Bb3 d6 c3 O-O h3 Na5 Bc2 c5 d4 Qc7 Nbd2 cxd4 "
                   "cxd4 Nc6 d5 Nb8 Nf1 Nbd7 N3h2 Bb7 Ng4 Rac8 Nfe3 Rfe8 Bd2 Nf8 Qf3 N6d7 Bb3 Nc5 Bc2 Nfd7 "
                   "Nf5 Bf8 Rac1 g6 Nfh6+"), None, None, 49, None),
    ("captures", 11, s("e4 d5 exd5 Qxd5 Nc3 Qd8 d4 Nf6 Nf3 Bg4 Bb5+"), None, None, 11, None),
    ("castle_short", 12, s("e4 e5 Nf3 Nc6 Bc4 Nf6 O-O Bc5 d3 d6 Bg5 O-O"), None, None, 12, None),
    ("truncated", 10, s("e4 e5 Nf3 Nc6"), "missing_move", 5, 4, None),
    ("knight_shuffle", 200, s("Nf3 Nf6 Ng1 Ng8") * 50, None, None, 16, "fivefold_repetition"),
    ("absent_key", 6, ["e4", "e5", "Nf3", None, "Bc4", "Nc6"], "missing_move", 4, 3, None),
    ("promotion", 10, s("a4 h5 a5 h4 a6 h3 axb7 hxg2 bxa8=Q gxf1=Q+"), None, None, 10, None),
    ("en_passant", 5, s("e4 d5 exd5 c5 dxc6"), None, None, 5, None),
    ("castle_long", 9, s("d4 d5 Nc3 Nc6 Bf4 Bf5 Qd2 Qd7 O-O-O"), None, None, 9, None),
    ("extra_cells", 2, s("e4 e5 Nf3 Nc6"), None, None, 2, None),
    ("junk_after_mate", 6, s("f3 e5 g4 Qh4# XYZ"), None, None, 4, "checkmate"),
    ("stalemate", 30, s("e3 a5 Qh5 Ra6 Qxa5 h5 Qxc7 Rah6 h4 f6 Qxd7+ Kf7 Qxb7 Qd3 Qxb8 Qh7 Qxc8 Kg6 Qe6"),
     None, None, 19, "stalemate"),
    ("bare_kings", 40, s("c4 d5 cxd5 Qxd5 Qc2 Qxg2 Qxc7 Qxg1 Qxb7 Qxh2 Qxb8 Qe5 Qxc8+ Rxc8 Rxh7 Qxb2 Rxh8 "
                         "Qxa2 Rxg8 Qxd2+ Kxd2 Rxc1 Rxg7 Rxb1 Rxf7 Rxf1 Rxf8+ Kxf8 Rxa7 Rxf2 Rxe7 Rxe2+ Kxe2 "
                         "Kxe7"), None, None, 34, "insufficient_material"),
    ("threefold_continues", 9, s("Nf3 Nf6 Ng1 Ng8") * 2 + ["XYZ"], "malformed_move", 9, 8, None),
    ("ambiguous", 5, s("d4 d5 Nf3 Nf6 Nd2"), "ambiguous_move", 5, 4, None),
    ("pinned_twin", 7, s("d4 e6 e3 Bb4+ Nc3 Nf6 Ne2"), None, None, 7, None),
    ("pinned_mover", 8, s("e4 e5 Nf3 d6 Bb5+ Nc6 O-O Nd4"), "illegal_move", 8, 7, None),
    ("castle_through_check", 9, s("e4 b6 g3 Ba6 Bg2 Nc6 Nf3 Nf6 O-O"), "illegal_move", 9, 8, None),
    ("castle_rights_lost", 11, s("e4 e5 Nf3 Nf6 Bc4 Bc5 Ke2 Ke7 Ke1 Ke8 O-O"), "illegal_move", 11, 10, None),
    ("en_passant_expired", 7, s("e4 a6 e5 d5 h3 h6 exd6"), "illegal_move", 7, 6, None),
    ("promotion_unnamed", 9, s("a4 h5 a5 h4 a6 h3 axb7 hxg2 bxa8"), "illegal_move", 9, 8, None),
    ("null_move", 2, s("e4 --"), "illegal_move", 2, 1, None),
    ("lenient_tokens", 4, s("e2e4 e5+ Nxf3 Nb8-c6"), None, None, 4, None),
    ("annotated", 1, s("e4!"), "malformed_move", 1, 0, None),
    ("negative_count", -1, s("XYZ"), None, None, 0, None),
    ("null_count", None, s("e4 e5"), "bad_ply_count", None, 0, None),
]


def long_game_without_draws():
    """456 legal plies with no automatic draw: knight and rook tours, then one pawn step."""
    tour = s("Nf3 Nf6 Rg1 Rg8 Nc3 Nc6 Rh1 Rh8 Ng1 Ng8 Nb1 Nb8")
    moves = []
    for f in "abdegh":
        for white, black in ((f + "3", f + "6"), (f + "4", f + "5")):
            moves += tour * 3 + [white, black]
    return moves


def seventy_five_move_game():
    white = s("Nf3 Rg1 Nc3 Rh1 Ng1 Nb1")
    black = s("Nf6 Rg8 Nc6 Rb8 Rh8 Ng8 Ra8 Nb8")
    moves = []
    for i in range(80):
        moves += [white[i % 6], black[i % 8]]
    return moves


def wide_schema(width=400, leading=("game_id string", "part int")):
    """DDL schema of a wide table: the leading columns, PlyCount and the first ``width`` turn columns."""
    from plyscrub.functions.notation import TURN_KEYS

    return ", ".join([*leading, "PlyCount string", *[f"{k} string" for k in TURN_KEYS[:width]]])


def wide_rows(cases, width=400):
    """Wide rows (game_id, part, PlyCount, W1 … B200) for the catalogue, PlyCount as text."""
    rows = []
    for i, (name, n, cells, *_rest) in enumerate(cases):
        padded = list(cells[:width]) + [None] * (width - len(cells[:width]))
        rows.append((name, 1 + i % 3, None if n is None else str(n), *padded))
    return rows, wide_schema(width)
