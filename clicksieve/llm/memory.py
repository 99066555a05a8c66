"""Release memory held by finished jobs in long-running Spark sessions."""

import ctypes
import gc
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def release_buffers() -> None:
    """Return unused Arrow memory to the OS so idle Python workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def release_finished_jobs(spark: SparkSession) -> None:
    """Release plans, broadcasts and shuffle files that are no longer referenced by a DataFrame.

    Spark cleans these up only after their handles are garbage-collected, which may take half an
    hour. Memory freed by the driver's Python and JVM processes is then returned to the OS.
    """
    gc.collect()
    release_buffers()
    spark._jvm.System.gc()
    _trim_python()
    _trim_jvm(spark)


def _trim_python() -> None:
    """Call ``malloc_trim`` if available. Only glibc provides or needs it."""
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _trim_jvm(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``, if the JVM supports it.

    Code compilation uses hundreds of megabytes of off-heap memory. The process retains that memory
    after it is freed, and garbage collection cannot reclaim it.
    """
    jvm = spark._jvm
    with suppress(Py4JError, PySparkException):
        # The MBean server's implementation class isn't public, so call through its interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        invoke_method.invoke(mbean_server, arguments)
