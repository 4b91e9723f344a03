"""Operations for preparing text corpora: sharding, packing, filtering, de-duplication and tokenizing."""
