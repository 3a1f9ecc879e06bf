WITH al AS (SELECT main_categories, categories, reference, upper(replace(k, '_', '-')) AS acorn, v AS index_value FROM (UNPIVOT acorn_details ON acorn_a, acorn_b, acorn_c, acorn_d, acorn_e, acorn_f, acorn_g, acorn_h, acorn_i, acorn_j, acorn_k, acorn_l, acorn_m, acorn_n, acorn_o, acorn_p, acorn_q INTO NAME k VALUE v) WHERE v IS NOT NULL)
SELECT * FROM al
