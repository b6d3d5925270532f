-- The mean mismatch of the enclosing group's pairs, from integer quotients with 18 decimals.
-- The quotients are rounded up, so that a mean which is exactly on a half is not cut below it.
((sum((abs(total_stocked - total_sold)::HUGEINT * 1e20::HUGEINT + abs(total_stocked) - 1)
      // nullif(abs(total_stocked), 0))
  // nullif(count(nullif(total_stocked, 0)), 0) + 5e15::HUGEINT) // 1e16::HUGEINT
)::BIGINT * 0.01
