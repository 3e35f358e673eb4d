"""DataFrame operators: facts, dense ids, products, history, masking, access, usage, sketches."""
