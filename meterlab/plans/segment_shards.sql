SELECT DISTINCT acorn AS segment, file FROM households WHERE acorn IN ('ACORN-A', 'ACORN-B', 'ACORN-C', 'ACORN-D')
